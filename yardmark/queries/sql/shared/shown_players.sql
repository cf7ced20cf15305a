clubs AS (
    SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY abbreviation ORDER BY team_id) = 1
), shown_players AS (
    SELECT player_id, name AS player_name, position, coalesce(team_name, team) AS team
    FROM players LEFT JOIN clubs ON team = abbreviation
)
