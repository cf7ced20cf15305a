-- include: sleeper_ids
, poll_members AS (
    SELECT message_id, received_at, sent_at, member.key AS source_id, member.value AS entry
    FROM polls, json_each(data) AS member
    WHERE json_type(data) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
), poll_entries AS (
    SELECT *, json_type(entry) = 'OBJECT' AS is_report, received_at::DATE AS report_date,
           IF(json_exists(entry, 'injury_type'), entry ->> 'injury_type', 'Unknown') AS injury_type,
           IF(json_exists(entry, 'body_part'), entry ->> 'body_part', 'Unknown') AS body_part,
           IF(json_exists(entry, 'status'), entry ->> 'status', 'Unknown') AS game_status,
           entry ->> 'practice_status' AS practice_status, entry ->> 'notes' AS notes,
           coalesce(length(injury_type) > 100 OR length(body_part) > 50 OR length(game_status) > 50
                    OR length(practice_status) > 50, false) AS too_long
    FROM poll_members
    WHERE entry::VARCHAR NOT IN ('null', '[]', '{}', '""', '0', '0.0', 'false')
), known_entries AS (
    SELECT *, CASE WHEN bool_or(NOT is_report) OVER poll THEN 'bad_entry'
                   WHEN bool_or(matches > 1) OVER poll THEN 'ambiguous_player'
                   WHEN bool_or(too_long) OVER poll THEN 'too_long' END AS rejection
    FROM poll_entries JOIN sleeper_ids USING (source_id)
    WINDOW poll AS (PARTITION BY message_id)
)
