WITH
-- include: merged_players
,
-- include: merged_games
,
-- include: merged_stats
SELECT 'unified_players' AS dataset, count(*) AS row_count FROM player_records
UNION ALL SELECT 'player_position_counts', count(*) FROM (SELECT DISTINCT position FROM player_records)
UNION ALL
SELECT 'player_multiple_sources', count(*)
FROM (SELECT 1 FROM player_records GROUP BY name, position HAVING count(DISTINCT source) > 1)
UNION ALL SELECT 'players', count(*) FROM merged_players
UNION ALL SELECT 'teams', count(*) FROM merged_teams
UNION ALL SELECT 'games', count(*) FROM merged_games
UNION ALL SELECT 'player_stats', count(*) FROM merged_stats
