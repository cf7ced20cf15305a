WITH
-- include: player_records
, violations(table_name, row_id, column_name, rule_name) AS (
    SELECT 'players', file_id, 'name', 'not_null' FROM player_records WHERE name IS NULL
    UNION ALL SELECT 'players', file_id, 'name', 'too_long' FROM player_records WHERE length(name) > 100
    UNION ALL SELECT 'players', file_id, 'position', 'too_long' FROM player_records WHERE length(position) > 10
    UNION ALL SELECT 'players', file_id, 'team', 'too_long' FROM player_records WHERE length(team) > 50
    UNION ALL SELECT 'games', seq, 'home_team_id', 'too_long' FROM unified_games WHERE length(home_team_id) > 10
    UNION ALL SELECT 'games', seq, 'away_team_id', 'too_long' FROM unified_games WHERE length(away_team_id) > 10
    UNION ALL SELECT 'games', seq, 'stadium', 'too_long' FROM unified_games WHERE length(stadium) > 100
    UNION ALL SELECT 'games', seq, 'weather', 'too_long' FROM unified_games WHERE length(weather) > 100
    UNION ALL SELECT 'player_stats', seq, 'stat_type', 'too_long' FROM stat_feed WHERE length(stat_type) > 50
    UNION ALL SELECT 'player_stats', seq, 'position_played', 'too_long'
    FROM stat_feed WHERE length(position_played) > 10
    UNION ALL
    SELECT 'player_stats', seq, 'player_id', 'foreign_key' FROM stat_feed
    WHERE player_id NOT IN (SELECT player_id FROM players)
    UNION ALL
    SELECT 'player_stats', seq, 'game_id', 'foreign_key' FROM stat_feed WHERE game_id NOT IN (SELECT game_id FROM games)
)
SELECT *, count(*) AS occurrences FROM violations GROUP BY ALL
