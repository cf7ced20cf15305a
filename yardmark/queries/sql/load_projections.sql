WITH
-- include: projected_rows
, incoming AS (
    SELECT *, TIMESTAMP '2023-11-14 04:00:00' AS loaded_at FROM projected_rows SEMI JOIN players USING (player_id)
)
SELECT projection_id AS stored_id, player_id, season, week, source, stat_category,
       IF(loaded_at IS NULL, stored.projected_points, incoming.projected_points) AS projected_points,
       IF(projection_id IS NULL, incoming.projected_value, stored.projected_value) AS projected_value,
       coalesce(loaded_at, updated_at) AS updated_at
FROM projections AS stored FULL JOIN incoming USING (player_id, season, week, source, stat_category)
