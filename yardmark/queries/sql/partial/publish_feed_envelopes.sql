WITH
-- include: payloads
SELECT response_id, topic, source, type, IF(kind = 'espn/players', json_array_length(data), NULL)::INT AS record_count
FROM payloads
