SELECT * REPLACE (last_value(value) OVER stat AS value, last_value(fantasy_points) OVER stat AS fantasy_points,
                  last_value(updated_at) OVER stat AS updated_at),
       count(*) OVER stat AS versions
FROM player_stats
WINDOW stat AS (
    PARTITION BY player_id, game_id, stat_type,
        IF(player_id IS NULL OR game_id IS NULL OR stat_type IS NULL, stat_id, 0)
    ORDER BY stat_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY stat_id = min(stat_id) OVER stat
