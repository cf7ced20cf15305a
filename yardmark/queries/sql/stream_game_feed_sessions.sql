WITH
-- include: envelopes
, gaps AS (
    SELECT game_id, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY game_id ORDER BY sent_at) + INTERVAL 15 MINUTES AS starts
    FROM envelopes WHERE topic = 'game-events' AND game_id IS NOT NULL AND sent_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY game_id ORDER BY sent_at) AS stretch FROM gaps
)
SELECT game_id, min(sent_at) AS first_event_at, max(sent_at) AS last_event_at, count(*) AS event_count
FROM numbered GROUP BY game_id, stretch
