valid_stats AS (
    SELECT * FROM stat_feed
    WHERE (player_id IS NULL OR player_id IN (SELECT player_id FROM players))
      AND (game_id IS NULL OR game_id IN (SELECT game_id FROM games))
      AND coalesce(length(stat_type), 0) <= 50 AND coalesce(length(position_played), 0) <= 10
)
