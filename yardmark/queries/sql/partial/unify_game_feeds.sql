WITH
-- include: envelopes
, lines AS (
    SELECT source, landed_at, file_id, generate_subscripts(parts, 1) AS place, TRY_CAST(unnest(parts) AS JSON) AS game
    FROM (SELECT *, string_split(content, chr(10)) AS parts FROM raw_game_files WHERE source IN ('nfl', 'pfr'))
), events AS (
    SELECT *, regexp_extract(game_id, '^(\d{4})w(\d\d)-([^-]+)-([^-]+)$', ['season', 'week', 'away', 'home']) AS id
    FROM envelopes WHERE topic = 'game-events' AND event_type IN ('kickoff', 'final')
), reports AS (
    SELECT (1, landed_at, file_id, place) AS turn,
           IF(json_type(game, 'season') LIKE '%BIGINT', TRY_CAST(game ->> 'season' AS INT), NULL) AS season,
           IF(json_type(game, 'week') LIKE '%BIGINT', TRY_CAST(game ->> 'week' AS INT), NULL) AS week,
           game ->> IF(source = 'nfl', '$.home', '$.home.team') AS home_team_id,
           game ->> IF(source = 'nfl', '$.away', '$.away.team') AS away_team_id,
           TRY_CAST(regexp_extract(game ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS game_date,
           game ->> IF(source = 'nfl', '$.stadium', '$.venue.stadium') AS stadium,
           game ->> IF(source = 'nfl', '$.weather', '$.venue.weather') AS weather,
           game -> IF(source = 'nfl', '$.home_score', '$.home.score') AS home,
           game -> IF(source = 'nfl', '$.away_score', '$.away.score') AS away
    FROM lines
    UNION ALL
    SELECT (0, received_at, message_id, 0), TRY_CAST(id.season AS INT), TRY_CAST(id.week AS INT), id.home, id.away,
           IF(event_type = 'kickoff', sent_at::DATE, NULL), NULL, NULL,
           IF(event_type = 'final', (data -> 'home_score'), NULL), data -> 'away_score'
    FROM events
), scored AS (
    SELECT *, json_type(home) LIKE '%BIGINT' AND json_type(away) LIKE '%BIGINT' AS has_score
    FROM (
        -- An object in the place of a club code is its JSON text, with the members in alphabetical order.
        SELECT * EXCLUDE (home_team_id, away_team_id),
               IF(json_type(TRY_CAST(COLUMNS('_team_id') AS JSON)) = 'OBJECT',
                  to_json(map_from_entries(list_sort(map_entries(
                      TRY_CAST(COLUMNS('_team_id') AS JSON)::MAP(VARCHAR, JSON)
                  ))))::VARCHAR, COLUMNS('_team_id'))
        FROM reports
    )
)
SELECT home_team_id, away_team_id, arg_max(game_date, turn) AS game_date, week, season,
       arg_max(stadium, turn) AS stadium, arg_max(weather, turn) AS weather,
       arg_max(TRY_CAST(home AS INT), turn) FILTER (has_score) AS home_score,
       arg_max(TRY_CAST(away AS INT), turn) FILTER (has_score) AS away_score
FROM scored WHERE season IS NOT NULL AND week IS NOT NULL AND home_team_id <> '' AND away_team_id <> ''
GROUP BY ALL
