WITH season_rows AS (
    SELECT * FROM player_stats JOIN players USING (player_id) WHERE season = 2023 AND week IS NOT NULL
), own AS (
    SELECT player_id, week, position, round(sum(fantasy_points), 6) AS fantasy_points FROM season_rows GROUP BY ALL
), baseline AS (
    SELECT position, week, avg(fantasy_points) AS avg_fantasy_points FROM season_rows GROUP BY ALL
), weeks AS (
    SELECT player_id, week, position FROM own
    UNION SELECT player_id, baseline.week, position FROM own JOIN baseline USING (position)
)
SELECT weeks.*, fantasy_points, avg_fantasy_points
FROM weeks LEFT JOIN baseline USING (position, week) LEFT JOIN own USING (player_id, week)
