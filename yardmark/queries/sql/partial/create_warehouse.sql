SELECT 'teams' AS table_name, count(*) AS row_count FROM teams
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'player_stats', count(*) FROM player_stats
UNION ALL SELECT 'projections', count(*) FROM projections
UNION ALL SELECT 'injuries', count(*) FROM injuries
UNION ALL SELECT unnest(['fantasy_leagues', 'fantasy_teams', 'fantasy_rosters']), 0
