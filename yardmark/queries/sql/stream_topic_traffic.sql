WITH
-- include: envelopes
SELECT topic, source, date_trunc('hour', sent_at) AS window_start, count(*) AS message_count,
       count(*) FILTER (received_at > sent_at + INTERVAL 5 MINUTES) AS late_count,
       max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM envelopes WHERE sent_at IS NOT NULL GROUP BY ALL
