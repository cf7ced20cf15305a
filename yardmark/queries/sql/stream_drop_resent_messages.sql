SELECT message_id, topic, received_at, length(payload)::INT AS payload_length
FROM topic_messages WHERE payload IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, payload ORDER BY received_at, message_id) = 1
