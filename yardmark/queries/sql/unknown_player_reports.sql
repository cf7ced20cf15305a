WITH
-- include: streamed_polls
SELECT message_id, source_id, received_at FROM poll_entries ANTI JOIN sleeper_ids USING (source_id)
