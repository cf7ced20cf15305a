WITH formats(scoring_format, per_catch) AS (
    VALUES ('Standard', 0.0), ('Half PPR', 0.5), ('PPR', 1.0)
), rescored AS (
    SELECT player_id, season, scoring_format, position, round(coalesce(sum(value * CASE
               WHEN position = 'QB' AND stat_type = 'passing_yards' THEN 0.04
               WHEN position = 'QB' AND stat_type = 'passing_tds' THEN 4
               WHEN position = 'QB' AND stat_type = 'interceptions' THEN -2
               WHEN position IN ('QB', 'RB') AND stat_type = 'rushing_yards' THEN 0.1
               WHEN position = 'RB' AND stat_type = 'rushing_tds' THEN 6
               WHEN position <> 'QB' AND stat_type = 'receptions' THEN per_catch
               WHEN position <> 'QB' AND stat_type = 'receiving_yards' THEN 0.1
               WHEN position IN ('WR', 'TE') AND stat_type = 'receiving_tds' THEN 6 END), 0), 6) AS points
    FROM player_stats JOIN players USING (player_id), formats
    WHERE season IS NOT NULL AND position IN ('QB', 'RB', 'WR', 'TE')
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season, scoring_format, position ORDER BY points DESC)::INT AS position_rank
FROM rescored
