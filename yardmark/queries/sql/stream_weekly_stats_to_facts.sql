WITH
-- include: envelopes
, lines AS (
    SELECT received_at, message_id, item.key::INT AS place, item.value ->> 'id' AS source_id,
           item.value -> 'stats' AS stats,
           IF(json_type(data, 'season') LIKE '%BIGINT', TRY_CAST(data ->> 'season' AS INT), NULL) AS season,
           IF(json_type(data, 'week') LIKE '%BIGINT', TRY_CAST(data ->> 'week' AS INT), NULL) AS week
    FROM envelopes, json_each(data -> 'lines') AS item
    WHERE topic = 'player-stats' AND route = 'nfl_stats' AND json_type(data, 'lines') = 'ARRAY'
), members AS (
    SELECT lines.*, member.key AS stat_type,
           IF(member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(member.value AS DOUBLE), NULL) AS amount
    FROM lines, json_each(stats) AS member WHERE week > 0 AND json_type(stats) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY message_id, place, member.key ORDER BY member.id DESC) = 1
), known AS (
    SELECT source_id, player_id, team FROM players WHERE source = 'nfl'
    QUALIFY player_id = min(player_id) OVER (PARTITION BY source_id)
), fixtures AS (
    SELECT season, week, abbreviation AS team, min(game_id) AS game_id
    FROM games JOIN teams ON team_id IN (home_team_id, away_team_id) GROUP BY ALL
)
SELECT player_id, game_id, stat_type, season, week, last(amount ORDER BY received_at, message_id, place) AS value,
       value * CASE WHEN stat_type = 'passing_yards' THEN 0.04 WHEN stat_type = 'passing_tds' THEN 4
                    WHEN stat_type = 'interceptions' THEN -2 WHEN stat_type = 'receptions' THEN 0.5
                    WHEN stat_type IN ('rushing_yards', 'receiving_yards') THEN 0.1
                    WHEN stat_type IN ('rushing_tds', 'receiving_tds') THEN 6 END AS fantasy_points,
       max(received_at) AS updated_at
FROM members JOIN known USING (source_id) JOIN fixtures USING (season, week, team)
WHERE amount IS NOT NULL AND length(stat_type) <= 50
GROUP BY player_id, game_id, stat_type, season, week
