sleeper_ids AS (
    SELECT source_id, min(player_id) AS player_id, count(*) AS matches
    FROM players WHERE source = 'sleeper' GROUP BY ALL
)
