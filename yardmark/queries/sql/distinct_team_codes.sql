SELECT home_team_id AS abbreviation FROM unified_games WHERE home_team_id <> ''
UNION
SELECT away_team_id FROM unified_games WHERE away_team_id <> ''
