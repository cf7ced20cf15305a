WITH
-- include: offense_rows
SELECT team, position, avg(fantasy_points) AS avg_fantasy_points, count(DISTINCT player_id) AS player_count
FROM offense_rows GROUP BY ALL ORDER BY team NULLS LAST, position
