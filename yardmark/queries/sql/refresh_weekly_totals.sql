WITH
-- include: merged_stats
, earlier AS (
    SELECT player_id, season, week, round(sum(fantasy_points), 6) AS old_points FROM player_stats GROUP BY ALL
), later AS (
    SELECT player_id, season, week, round(sum(fantasy_points), 6) AS new_points FROM merged_stats GROUP BY ALL
)
SELECT player_id, season, week, old_points, new_points
FROM earlier FULL JOIN later USING (player_id, season, week)
WHERE player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL AND old_points IS DISTINCT FROM new_points
