WITH
-- include: envelopes
, game_events AS (
    SELECT *, json_type(data, 'home_score') LIKE '%BIGINT' AND json_type(data, 'away_score') LIKE '%BIGINT' AS scored
    FROM envelopes WHERE topic = 'game-events' AND game_id IS NOT NULL AND sent_at IS NOT NULL
)
SELECT game_id,
       (last(data ->> 'home_score' ORDER BY sent_at, message_id) FILTER (scored))::INT AS home_score,
       (last(data ->> 'away_score' ORDER BY sent_at, message_id) FILTER (scored))::INT AS away_score,
       count(*) FILTER (event_type = 'final') > 0 AS is_final, count(*) AS event_count, max(sent_at) AS last_event_at
FROM game_events GROUP BY ALL
