WITH
-- include: player_records
,
-- include: merged_teams
,
-- include: valid_stats
,
-- include: projected_rows
,
-- include: fetched_polls
, player_load AS (
    SELECT count(*) FILTER (name IS NULL OR length(name) > 100 OR length(position) > 10 OR length(team) > 50) AS faults,
           count(DISTINCT [source, source_id]) FILTER (source_id IS NOT NULL) AS incoming
    FROM player_records
), game_load AS (
    SELECT count(*) FILTER (length(stadium) > 100 OR length(weather) > 100)
               + (SELECT count(*) FROM codes WHERE length(code) > 10) AS faults,
           count(DISTINCT (home_team_id, away_team_id, game_date, season, week)) AS incoming
    FROM unified_games WHERE home_team_id <> '' AND away_team_id <> ''
), ids_then_stored AS (
    SELECT source_id FROM sleeper_ids
    UNION SELECT source_id FROM player_records WHERE source = 'sleeper' AND (SELECT faults FROM player_load) = 0
), loads(table_name, faults, incoming) AS (
    SELECT 'players', * FROM player_load
    UNION ALL SELECT 'teams', faults, (SELECT count(*) FROM codes) FROM game_load
    UNION ALL SELECT 'games', * FROM game_load
    UNION ALL
    SELECT 'player_stats', (SELECT count(*) FROM stat_feed) - count(*),
           count(DISTINCT player_id || '/' || game_id || '/' || stat_type)
    FROM valid_stats
    UNION ALL
    SELECT 'projections', count(*) FILTER (player_id NOT IN (SELECT player_id FROM players)), count(*)
    FROM projected_rows
    UNION ALL
    SELECT 'injuries', count(*) FILTER (too_long), count(DISTINCT (source_id, report_date))
    FROM poll_entries SEMI JOIN ids_then_stored USING (source_id) WHERE is_report
)
SELECT table_name, IF(faults > 0, 'rolled_back', 'loaded') AS status, IF(faults > 0, 0, incoming) AS rows_loaded
FROM loads
