WITH
-- include: offense_rows
SELECT team, avg(fantasy_points) AS avg_fantasy_points, count(DISTINCT player_id) AS player_count
FROM offense_rows GROUP BY ALL ORDER BY avg_fantasy_points DESC NULLS FIRST
