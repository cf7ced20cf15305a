WITH
-- include: merged_games
SELECT merged_games.* EXCLUDE (home_team_id, away_team_id), home.abbreviation AS home_team,
       away.abbreviation AS away_team
FROM merged_games
LEFT JOIN merged_teams AS home ON home_team_id = home.team_id
LEFT JOIN merged_teams AS away ON away_team_id = away.team_id
