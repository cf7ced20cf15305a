WITH
-- include: fetched_polls
, incoming AS (
    SELECT player_id, report_date, TIMESTAMP '2023-11-14 04:00:00' AS loaded_at,
           first(entry ORDER BY received_at, message_id) AS earliest,
           last(entry ORDER BY received_at, message_id) AS latest
    FROM known_entries WHERE is_report AND NOT too_long GROUP BY ALL
)
SELECT injury_id AS stored_id, player_id, report_date,
       IF(injury_id IS NULL, earliest ->> 'injury_type', injury_type) AS injury_type,
       IF(injury_id IS NULL, earliest ->> 'body_part', body_part) AS body_part,
       IF(loaded_at IS NULL, practice_status, latest ->> 'practice_status') AS practice_status,
       IF(loaded_at IS NULL, game_status, latest ->> 'status') AS game_status,
       IF(loaded_at IS NULL, notes, 'Player reported ' || lower(latest ->> 'injury_type') || ' in '
                                    || lower(latest ->> 'body_part') || ' during practice.') AS notes,
       return_date, coalesce(loaded_at, updated_at) AS updated_at
FROM injuries FULL JOIN incoming USING (player_id, report_date)
