WITH
-- include: valid_stats
SELECT (SELECT coalesce(max(stat_id), 0) FROM player_stats) + row_number() OVER (ORDER BY seq) AS stat_id,
       * EXCLUDE (seq), TIMESTAMP '2023-11-14 04:00:00' AS created_at, TIMESTAMP '2023-11-14 04:00:00' AS updated_at
FROM valid_stats
