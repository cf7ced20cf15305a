filled_lines AS (
    SELECT DISTINCT seq, player_id, position, coalesce(COLUMNS(* EXCLUDE (seq, player_id, position)), 0) FROM stat_lines
), scored_lines AS (
    SELECT *, IF(position = 'QB', 0, receptions) AS catches,
           CASE WHEN position = 'QB'
                    THEN 0.04 * passing_yards + 4 * passing_tds - 2 * interceptions + 0.1 * rushing_yards
                WHEN position = 'RB' THEN 0.1 * rushing_yards + 6 * rushing_tds + 0.1 * receiving_yards
                WHEN position IN ('WR', 'TE') THEN 0.1 * receiving_yards + 6 * receiving_tds END AS base_points
    FROM filled_lines
)
