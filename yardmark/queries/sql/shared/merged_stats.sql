-- include: valid_stats
, incoming_stats AS (
    SELECT player_id, game_id, stat_type, arg_min(feed, seq) AS earliest, arg_max(feed, seq) AS latest,
           TIMESTAMP '2023-11-14 04:00:00' AS loaded_at
    FROM valid_stats AS feed
    WHERE player_id IS NOT NULL AND game_id IS NOT NULL AND stat_type IS NOT NULL
    GROUP BY ALL
), merged_stats AS (
    SELECT stat_id AS stored_id, player_id, game_id, stat_type,
           IF(stat_id IS NULL, earliest.week, stored.week) AS week,
           IF(stat_id IS NULL, earliest.season, stored.season) AS season,
           IF(stat_id IS NULL, earliest.position_played, stored.position_played) AS position_played,
           IF(stat_id IS NULL, earliest.snap_count, stored.snap_count) AS snap_count,
           IF(loaded_at IS NULL, stored.value, latest.value) AS value,
           IF(loaded_at IS NULL, stored.fantasy_points, latest.fantasy_points) AS fantasy_points,
           IF(stat_id IS NULL, loaded_at, created_at) AS created_at, coalesce(loaded_at, updated_at) AS updated_at
    FROM player_stats AS stored FULL JOIN incoming_stats USING (player_id, game_id, stat_type)
)
