WITH
-- include: merged_teams
SELECT * EXCLUDE (team_id) FROM merged_teams
