WITH
-- include: open_reports
SELECT row_number() OVER (ORDER BY count(*) DESC, team)::INT AS rank, team, count(*) AS report_count
FROM open_reports WHERE team IS NOT NULL GROUP BY team ORDER BY rank LIMIT 10
