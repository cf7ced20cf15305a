WITH
-- include: envelopes
SELECT topic,
       CASE WHEN malformed THEN 'malformed'
            WHEN topic LIKE 'player-%' AND is_empty THEN 'empty'
            WHEN topic = 'player-stats' AND route = 'unknown' THEN 'unknown_kind'
            WHEN topic = 'player-injuries' AND (source = 'sleeper' AND type = 'injuries') IS NOT TRUE
                THEN 'unknown_kind'
            ELSE 'handled' END AS outcome,
       count(*) AS message_count, max(received_at) AS last_received_at
FROM envelopes
WHERE topic IN ('player-stats', 'player-injuries', 'game-events', 'fantasy-transactions')
GROUP BY ALL
