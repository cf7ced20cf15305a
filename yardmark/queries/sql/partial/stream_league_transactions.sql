WITH
-- include: envelopes
SELECT message_id, source, type, sent_at, data_size, data
FROM envelopes WHERE topic = 'fantasy-transactions' AND NOT malformed
