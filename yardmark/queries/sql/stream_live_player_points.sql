WITH
-- include: envelopes
,
-- include: sleeper_ids
, plays AS (
    SELECT DISTINCT payload, game_id, data ->> 'player_id' AS source_id,
           TRY_CAST((data -> 'fantasy_points')::VARCHAR AS DOUBLE) AS points
    FROM envelopes WHERE topic = 'game-events' AND event_type = 'play' AND game_id IS NOT NULL AND source_id IS NOT NULL
)
SELECT game_id, plays.source_id, player_id, name AS player_name, position, count(*) AS play_count,
       round(sum(points), 6) AS fantasy_points
FROM plays LEFT JOIN sleeper_ids USING (source_id) LEFT JOIN players USING (player_id)
GROUP BY ALL
