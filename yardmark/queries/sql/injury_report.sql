WITH
-- include: open_reports
SELECT player_name, position, team, injury_type, body_part, practice_status, game_status, report_date, notes
FROM open_reports ORDER BY report_date DESC NULLS FIRST, player_name
