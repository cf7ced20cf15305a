WITH
-- include: shown_players
, ballots AS (
    SELECT DISTINCT name, position, numbered.team AS espn_team, abbreviation, team_name
    FROM players AS numbered JOIN players AS coded USING (name, position) JOIN clubs ON coded.team = abbreviation
    WHERE numbered.source = 'espn' AND numbered.team <> '' AND coded.source IN ('nfl', 'sleeper')
)
SELECT espn_team, abbreviation, team_name, count(*) AS votes,
       sum(count(*)) OVER (PARTITION BY espn_team)::BIGINT AS total_votes
FROM ballots GROUP BY espn_team, abbreviation, team_name
QUALIFY row_number() OVER (PARTITION BY espn_team ORDER BY count(*) DESC, abbreviation) = 1
