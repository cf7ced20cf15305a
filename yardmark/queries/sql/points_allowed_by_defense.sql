WITH
-- include: allowed
SELECT *, points_allowed / game_count AS points_per_game,
       rank() OVER (PARTITION BY season, position ORDER BY round(points_per_game, 6) DESC)::INT AS matchup_rank
FROM allowed
