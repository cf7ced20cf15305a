-- include: envelopes
, stat_elements AS (
    SELECT message_id, envelopes.type, element.key::INT + 1 AS line_no, element.value AS line
    FROM envelopes, json_each(data) AS element
    WHERE topic = 'player-stats' AND source = 'pfr' AND data_type = 'ARRAY'
), flat_stats AS (
    SELECT message_id, stat_elements.type, line_no, line, member.key AS stat,
           IF(json_type(line, 'season') LIKE '%BIGINT', TRY_CAST(line ->> 'season' AS INT), NULL) AS season,
           IF(json_type(line, 'week') LIKE '%BIGINT', TRY_CAST(line ->> 'week' AS INT), NULL) AS week,
           IF(member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(member.value AS DOUBLE), NULL) AS value
    FROM stat_elements, json_each(line -> 'stats') AS member
    WHERE json_type(line, 'stats') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY message_id, line_no, member.key ORDER BY member.id DESC) = 1
)
