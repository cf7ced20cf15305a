WITH
-- include: envelopes
SELECT message_id, event_type, game_id, sent_at AS event_time, received_at, NOT is_empty AS has_data, data
FROM envelopes WHERE topic = 'game-events' AND NOT malformed
