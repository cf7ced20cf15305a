WITH
-- include: open_reports
SELECT game_status, list_position(['Out', 'Doubtful', 'Questionable', 'Probable'], game_status) AS status_order,
       count(*) AS report_count
FROM open_reports WHERE status_order > 0 GROUP BY ALL ORDER BY status_order
