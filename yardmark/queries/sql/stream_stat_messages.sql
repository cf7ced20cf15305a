WITH
-- include: envelopes
SELECT message_id, source, type, route, data_size AS record_count,
       IF(route = 'espn_players', data ->> '$[0].id', NULL) AS first_player_id,
       IF(route = 'nfl_stats' AND json_type(data, 'season') LIKE '%BIGINT', data ->> 'season', NULL)::INT AS season,
       IF(route = 'nfl_stats' AND json_type(data, 'week') LIKE '%BIGINT', data ->> 'week', NULL)::INT AS week
FROM envelopes
WHERE topic = 'player-stats' AND data_size > 0 AND NOT (route = 'nfl_stats' AND data_type = 'ARRAY')
