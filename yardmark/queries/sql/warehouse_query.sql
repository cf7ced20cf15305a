WITH
-- include: shown_players
SELECT shown.player_id, player_name AS name, position, team, count(stat_id) AS stat_rows,
       count(DISTINCT game_id) AS game_count, round(sum(fantasy_points), 6) AS fantasy_points
FROM shown_players AS shown LEFT JOIN player_stats AS stats ON stats.player_id = shown.player_id AND season = 2023
WHERE contains(player_name, 'O''')
GROUP BY ALL
