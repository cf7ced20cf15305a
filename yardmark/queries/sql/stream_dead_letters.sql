WITH
-- include: streamed_polls
SELECT message_id, topic, received_at,
       CASE WHEN malformed THEN 'malformed'
            WHEN is_empty THEN NULL
            WHEN topic = 'player-stats' AND data_type NOT IN ('ARRAY', 'OBJECT') THEN 'bad_data'
            WHEN topic = 'player-stats' AND data_type = 'ARRAY' AND route = 'nfl_stats' THEN 'bad_data'
            WHEN message_id IN (SELECT message_id FROM polls) AND data_type <> 'OBJECT' THEN 'bad_data'
            ELSE rejection END AS reason,
       payload
FROM envelopes LEFT JOIN (SELECT DISTINCT message_id, rejection FROM known_entries) USING (message_id)
WHERE reason IS NOT NULL
