WITH
-- include: envelopes
,
-- include: sleeper_ids
, updates AS (
    SELECT received_at, message_id, item.key::INT AS place, source,
           item.value ->> 'player_id' AS source_id, item.value ->> 'stat_category' AS stat_category,
           IF(json_type(item.value, 'season') LIKE '%BIGINT', item.value ->> 'season', NULL)::INT AS season,
           IF(json_type(item.value, 'week') LIKE '%BIGINT', item.value ->> 'week', NULL)::INT AS week,
           TRY_CAST((item.value -> 'projected_points')::VARCHAR AS DOUBLE) AS points,
           TRY_CAST((item.value -> 'projected_value')::VARCHAR AS DOUBLE) AS amount
    FROM envelopes, json_each(data) AS item
    WHERE topic = 'projections-updates' AND envelopes.type = 'projections' AND source IS NOT NULL
        AND data_type = 'ARRAY'
)
SELECT player_id, season, week, source, stat_category,
       last(points ORDER BY received_at, message_id, place) AS projected_points,
       first(amount ORDER BY received_at, message_id, place) AS projected_value, max(received_at) AS updated_at
FROM updates JOIN sleeper_ids USING (source_id)
WHERE season IS NOT NULL AND week IS NOT NULL AND stat_category IS NOT NULL
GROUP BY ALL
