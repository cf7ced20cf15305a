codes AS (
    SELECT code FROM (SELECT home_team_id FROM unified_games UNION SELECT away_team_id FROM unified_games) AS seen(code)
    WHERE code <> ''
), merged_teams AS (
    SELECT team_id, team_id AS stored_id, team_name, abbreviation, conference, division, created_at, updated_at
    FROM teams
    UNION ALL
    SELECT (SELECT max(team_id) FROM teams) + 1000000000 + row_number() OVER (ORDER BY code), NULL, code, code,
           NULL, NULL, TIMESTAMP '2023-11-14 04:00:00', TIMESTAMP '2023-11-14 04:00:00'
    FROM codes ANTI JOIN teams ON code = abbreviation
    WHERE length(code) <= 10
)
