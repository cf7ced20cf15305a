WITH
-- include: open_reports
SELECT position, count(*) AS report_count FROM open_reports WHERE position IS NOT NULL
GROUP BY ALL ORDER BY report_count DESC
