forecasts AS (
    SELECT player_id, source, avg(projected_points) AS points FROM projections
    WHERE season = 2023 AND week = 11 AND source IS NOT NULL AND projected_points IS NOT NULL GROUP BY ALL
), availabilities AS (
    SELECT player_id, CASE trim(game_status) WHEN 'Reserve' THEN 0 WHEN 'Out' THEN 0 WHEN 'Doubtful' THEN 0.25
                                             WHEN 'Questionable' THEN 0.6 WHEN 'Probable' THEN 0.9 END AS availability
    FROM injuries WHERE return_date IS NULL AND report_date <= DATE '2023-11-14'
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY report_date DESC, injury_id DESC) = 1
), outlook AS (
    SELECT source_id, player_id, name, position, consensus IS NOT NULL AS projected,
           round(coalesce(consensus, 0) * coalesce(availability, 1), 6) AS expected
    FROM players
    LEFT JOIN (SELECT player_id, avg(points) AS consensus FROM forecasts GROUP BY ALL) USING (player_id)
    LEFT JOIN availabilities USING (player_id)
    WHERE source = 'sleeper'
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY consensus IS NULL, player_id) = 1
)
