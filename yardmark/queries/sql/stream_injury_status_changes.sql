WITH
-- include: streamed_polls
SELECT source_id, message_id, received_at, lag(game_status) OVER history AS old_status, game_status AS new_status
FROM poll_entries WHERE is_report
WINDOW history AS (PARTITION BY source_id ORDER BY received_at, message_id)
QUALIFY row_number() OVER history > 1 AND old_status IS DISTINCT FROM new_status
