WITH
-- include: flat_stats
SELECT message_id, line_no, line ->> 'player_id' AS player_id, season, week, line ->> 'opponent' AS opponent, stat,
       value
FROM flat_stats WHERE type = 'gamelog'
