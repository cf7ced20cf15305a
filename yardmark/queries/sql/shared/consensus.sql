-- include: shown_players
, source_means AS (
    SELECT player_name, position, team, source, avg(projected_points) AS points
    FROM projections JOIN shown_players USING (player_id)
    WHERE season = 2023 AND week = 11
      AND position IS NOT NULL AND team IS NOT NULL AND source IS NOT NULL AND projected_points IS NOT NULL
    GROUP BY ALL
), consensus AS (
    SELECT player_name, position, team,
           max(points) FILTER (source = 'espn') AS espn,
           max(points) FILTER (source = 'yahoo') AS yahoo,
           max(points) FILTER (source = 'sleeper') AS sleeper,
           avg(points) AS avg_projection, count(*)::INT AS source_count
    FROM source_means GROUP BY ALL
)
