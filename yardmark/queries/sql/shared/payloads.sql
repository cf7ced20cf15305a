bodies AS (
    SELECT response_id, source, type, fetched_at, params.*, source || '/' || type AS kind,
           kind IN ('espn/players', 'espn/teams') AS wrapped, TRY_CAST(body AS JSON) AS doc,
           CASE WHEN source = 'pfr' OR kind IN ('espn/players', 'nfl/player_stats', 'sleeper/players')
                    THEN 'player-stats'
                WHEN kind IN ('espn/teams', 'espn/league_info', 'yahoo/league_data', 'sleeper/league')
                    THEN 'fantasy-transactions'
                WHEN kind = 'sleeper/injuries' THEN 'player-injuries' END AS topic
    FROM provider_responses
), payloads AS (
    SELECT *, IF(wrapped, IF(json_exists(doc, type), doc -> type, '[]'::JSON), doc) AS data,
           'raw-' || source || '-data' AS bucket,
           CASE WHEN kind = 'espn/players' THEN 'players/' || year || '/batch_' || page_offset || '_' || page_limit
                WHEN kind = 'espn/teams' THEN 'league/' || league_id || '/' || year || '/teams'
                WHEN kind = 'espn/league_info' THEN 'league/' || league_id || '/' || year || '/info'
                WHEN kind = 'nfl/player_stats' THEN 'stats/' || season
                    || IF(week <> 0, '/week_' || week, '/full_season')
                WHEN kind = 'yahoo/league_data' THEN 'league/' || league_key || '/info'
                WHEN kind = 'sleeper/players' THEN 'players/all_players'
                WHEN kind = 'sleeper/league' THEN 'leagues/' || league_id || '/info'
                WHEN kind = 'sleeper/injuries' THEN 'injuries/latest'
                WHEN kind = 'pfr/gamelog' THEN 'players/' || player_id || '/gamelog_' || season
                ELSE 'stats/' || season || '/' || type END || '.json' AS object_name
    FROM bodies
    WHERE topic IS NOT NULL AND doc IS NOT NULL
      AND (NOT wrapped OR (json_type(doc) = 'OBJECT' AND json_type(data) = 'ARRAY'))
)
