polls AS (
    SELECT response_id AS message_id, fetched_at AS received_at, fetched_at AS sent_at, TRY_CAST(body AS JSON) AS data
    FROM provider_responses WHERE source = 'sleeper' AND type = 'injuries'
),
-- include: poll_entries
