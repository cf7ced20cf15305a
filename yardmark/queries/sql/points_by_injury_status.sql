WITH outings AS (
    SELECT player_id, game_id, position, game_date, round(sum(fantasy_points), 6) AS score
    FROM player_stats JOIN players USING (player_id) JOIN games USING (game_id)
    WHERE fantasy_points IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL
), reported AS (
    SELECT position, score, injury_id, game_status
    FROM outings LEFT JOIN injuries
      ON injuries.player_id = outings.player_id AND report_date BETWEEN game_date - 6 AND game_date - 1
    QUALIFY row_number() OVER (PARTITION BY outings.player_id, game_id ORDER BY report_date DESC, injury_id DESC) = 1
)
SELECT position, injury_id IS NOT NULL AS reported, game_status, count(*) AS outing_count, avg(score) AS avg_points
FROM reported GROUP BY ALL
