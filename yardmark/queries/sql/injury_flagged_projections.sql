WITH source_means AS (
    SELECT player_id, source, avg(projected_points) AS points FROM projections
    WHERE season = 2023 AND week = 11 AND source IS NOT NULL AND projected_points IS NOT NULL GROUP BY ALL
), form AS (
    SELECT player_id, round(sum(fantasy_points), 6) / count(DISTINCT week) AS season_avg FROM player_stats
    WHERE season = 2023 AND week BETWEEN 1 AND 10 AND fantasy_points IS NOT NULL GROUP BY ALL
), latest AS (
    SELECT * FROM injuries WHERE return_date IS NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY report_date DESC, injury_id DESC) = 1
)
SELECT player_id, name AS player_name, position, avg(points) AS avg_projection, season_avg, report_date, game_status
FROM players JOIN source_means USING (player_id) LEFT JOIN form USING (player_id) LEFT JOIN latest USING (player_id)
GROUP BY ALL
