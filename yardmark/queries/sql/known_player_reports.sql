WITH
-- include: streamed_polls
SELECT message_id, received_at, source_id, player_id, report_date, injury_type, body_part, practice_status,
       game_status, notes, rejection
FROM known_entries
