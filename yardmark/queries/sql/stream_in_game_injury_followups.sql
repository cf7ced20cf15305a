WITH
-- include: streamed_polls
, incidents AS (
    SELECT message_id, game_id, data ->> 'player_id' AS source_id, sent_at AS injured_at
    FROM envelopes
    WHERE topic = 'game-events' AND event_type = 'injury' AND sent_at IS NOT NULL AND source_id IS NOT NULL
)
SELECT incidents.*, sent_at AS reported_at, game_status
FROM incidents LEFT JOIN poll_entries AS report
  ON is_report AND report.source_id = incidents.source_id AND sent_at BETWEEN injured_at
      AND injured_at + INTERVAL 48 HOURS
QUALIFY row_number() OVER (PARTITION BY incidents.message_id ORDER BY sent_at, report.message_id) = 1
