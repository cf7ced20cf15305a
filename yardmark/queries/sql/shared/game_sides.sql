kept_games AS (
    SELECT * FROM games
    WHERE season IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
    QUALIFY row_number() OVER (PARTITION BY home_team_id, away_team_id, game_date, season, week ORDER BY game_id) = 1
), game_sides AS (
    SELECT season, week, home_team_id AS team_id, away_team_id AS opponent_id, home_score AS own, away_score AS other
    FROM kept_games
    UNION ALL
    SELECT season, week, away_team_id, home_team_id, away_score, home_score FROM kept_games
)
