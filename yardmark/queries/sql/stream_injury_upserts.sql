WITH
-- include: streamed_polls
SELECT player_id, report_date,
       first(injury_type ORDER BY received_at, message_id) AS injury_type,
       first(body_part ORDER BY received_at, message_id) AS body_part,
       last(practice_status ORDER BY received_at, message_id) AS practice_status,
       last(game_status ORDER BY received_at, message_id) AS game_status,
       first(notes ORDER BY received_at, message_id) AS notes
FROM known_entries WHERE rejection IS NULL GROUP BY ALL
