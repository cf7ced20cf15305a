SELECT position, week, avg(fantasy_points) AS avg_fantasy_points
FROM player_stats JOIN players USING (player_id) WHERE season = 2023 AND position IS NOT NULL GROUP BY ALL
