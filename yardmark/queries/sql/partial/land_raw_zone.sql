WITH
-- include: payloads
SELECT bucket, object_name, response_id, fetched_at, count(*) OVER object AS versions, data AS content
FROM payloads WHERE object_name IS NOT NULL
WINDOW object AS (PARTITION BY bucket, object_name)
QUALIFY row_number() OVER (object ORDER BY fetched_at DESC, response_id DESC) = 1
