-- include: scored_lines
, current_lines AS (
    SELECT *, base_points + 0.5 * catches AS points FROM scored_lines WHERE player_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY player_id) AND base_points IS NOT NULL
), category_rows AS (
    SELECT player_id, 'espn' AS source, points AS projected_points, 'passing_yards' AS stat_category,
           passing_yards AS projected_value
    FROM current_lines WHERE position = 'QB'
    UNION ALL SELECT player_id, 'espn', points, 'passing_tds', passing_tds FROM current_lines WHERE position = 'QB'
    UNION ALL SELECT player_id, 'espn', points, 'rushing_yards', rushing_yards FROM current_lines WHERE position = 'RB'
    UNION ALL
    SELECT player_id, 'espn', points, 'receiving_yards', receiving_yards
    FROM current_lines WHERE position IN ('WR', 'TE')
    UNION ALL
    SELECT player_id, unnest(['yahoo', 'sleeper']), points * (0.9 + 0.1 * (((player_id + 1) % 3 + 3) % 3)), 'total',
           NULL
    FROM current_lines
), projected_rows AS (
    SELECT *, 2023 AS season, unnest([10, 11, 12]) AS week FROM category_rows
)
