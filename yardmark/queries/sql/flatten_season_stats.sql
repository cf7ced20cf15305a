WITH
-- include: flat_stats
SELECT message_id, line_no, line ->> 'player_name' AS player_name, line ->> 'team' AS team, season,
       line ->> 'stat_type' AS stat_type, stat, value
FROM flat_stats WHERE type IN ('passing', 'rushing', 'receiving')
