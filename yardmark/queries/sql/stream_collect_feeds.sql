WITH
-- include: payloads
, published AS (
    SELECT response_id, fetched_at AS sent_at,
           CASE json_type(data) WHEN 'ARRAY' THEN json_array_length(data)
                                WHEN 'OBJECT' THEN list_unique(json_keys(data)) END AS records
    FROM payloads
)
SELECT source, type, fetched_at::DATE AS fetch_date, topic, count(sent_at) AS published_count,
       count(*) - count(sent_at) AS skipped_count, coalesce(sum(records), 0)::BIGINT AS record_count,
       max(sent_at) AS last_timestamp
FROM bodies LEFT JOIN published USING (response_id) GROUP BY ALL
