WITH gaps AS (
    SELECT *, report_date - lag(report_date) OVER (PARTITION BY player_id ORDER BY report_date, injury_id) > 7 AS starts
    FROM injuries WHERE player_id IS NOT NULL AND report_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY player_id ORDER BY report_date, injury_id) AS spell FROM gaps
)
SELECT player_id, min(report_date) AS first_report, max(report_date) AS last_report, count(*) AS report_count,
       first(injury_type ORDER BY report_date, injury_id) AS injury_type,
       first(body_part ORDER BY report_date, injury_id) AS body_part,
       last(game_status ORDER BY report_date, injury_id) AS last_status,
       last(return_date ORDER BY report_date, injury_id) AS return_date
FROM numbered GROUP BY player_id, spell
