WITH
-- include: payloads
SELECT bucket, object_name, response_id, fetched_at FROM payloads WHERE object_name IS NOT NULL
