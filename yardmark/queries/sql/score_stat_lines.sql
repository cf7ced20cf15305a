WITH
-- include: scored_lines
SELECT seq, player_id, position, round(base_points, 6) AS standard_points,
       round(base_points + 0.5 * catches, 6) AS half_ppr_points, round(base_points + catches, 6) AS ppr_points
FROM scored_lines WHERE base_points IS NOT NULL
