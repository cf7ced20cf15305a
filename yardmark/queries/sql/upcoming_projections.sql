WITH
-- include: shown_players
SELECT player_name, position, team, source, projected_points, stat_category, projected_value
FROM projections JOIN shown_players USING (player_id) WHERE season = 2023 AND week = 11
ORDER BY projected_points DESC NULLS FIRST, player_name
