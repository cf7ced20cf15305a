-- include: envelopes
, polls AS (
    SELECT * FROM envelopes WHERE topic = 'player-injuries' AND source = 'sleeper' AND type = 'injuries'
),
-- include: poll_entries
