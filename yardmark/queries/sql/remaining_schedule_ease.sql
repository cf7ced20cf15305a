WITH player_stats AS (
    SELECT * FROM main.player_stats WHERE week <= 10
),
-- include: allowed
, ahead AS (
    SELECT * FROM games WHERE season = 2023 AND week > 10 AND home_team_id <> away_team_id
), fixtures AS (
    SELECT week, home_team_id AS team_id, away_team_id AS opponent_id FROM ahead
    UNION SELECT week, away_team_id, home_team_id FROM ahead
), faced AS (
    SELECT fixtures.team_id, position, count(*) AS games_left,
           round(avg(points_allowed / game_count), 6) AS opponent_points_allowed
    FROM fixtures JOIN allowed ON allowed.team_id = opponent_id AND season = 2023 GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY position ORDER BY opponent_points_allowed DESC)::INT AS ease_rank FROM faced
