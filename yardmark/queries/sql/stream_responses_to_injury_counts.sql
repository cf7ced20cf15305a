WITH
-- include: fetched_polls
, incoming AS (
    SELECT player_id, report_date, true AS polled, last(game_status ORDER BY received_at, message_id) AS latest
    FROM known_entries WHERE rejection IS NULL GROUP BY ALL
), merged AS (
    SELECT player_id, return_date, IF(polled, latest, game_status) AS game_status
    FROM injuries FULL JOIN incoming USING (player_id, report_date)
)
SELECT position, game_status, count(*) AS report_count
FROM merged JOIN players USING (player_id)
WHERE return_date IS NULL AND game_status IN ('Out', 'Doubtful', 'Questionable', 'Probable')
GROUP BY ALL
