parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc FROM (SELECT DISTINCT * FROM topic_messages)
), envelopes AS (
    SELECT message_id, topic, received_at, payload,
           json_type(doc) IS DISTINCT FROM 'OBJECT' AS malformed,
           doc ->> 'source' AS source, doc ->> 'type' AS type,
           doc ->> 'event_type' AS event_type, doc ->> 'game_id' AS game_id,
           try_strptime(doc ->> 'timestamp', ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS sent_at,
           doc -> 'data' AS data, json_type(doc, 'data') AS data_type,
           coalesce((doc -> 'data')::VARCHAR IN ('null', '[]', '{}', '""', '0', '0.0', 'false'), true) AS is_empty,
           (CASE data_type WHEN 'ARRAY' THEN json_array_length(data)
                           WHEN 'OBJECT' THEN list_unique(json_keys(data)) END)::INT AS data_size,
           CASE WHEN source = 'espn' AND type = 'players' THEN 'espn_players'
                WHEN source = 'nfl' AND type = 'player_stats' THEN 'nfl_stats'
                WHEN source = 'sleeper' AND type = 'players' THEN 'sleeper_players'
                WHEN source = 'pfr' AND type IN ('passing', 'rushing', 'receiving', 'gamelog') THEN 'pfr_stats'
                ELSE 'unknown' END AS route
    FROM parsed
)
