-- include: player_records
, incoming_players AS (
    SELECT *, TIMESTAMP '2023-11-14 04:00:00' AS loaded_at FROM player_records
    WHERE source_id IS NOT NULL AND length(name) <= 100
      AND coalesce(length(position), 0) <= 10 AND coalesce(length(team), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY landed_at DESC, file_id DESC, place DESC) = 1
), merged_players AS (
    SELECT player_id AS stored_id, source, source_id, coalesce(incoming.name, stored.name) AS name,
           IF(loaded_at IS NULL, stored.position, incoming.position) AS position,
           IF(loaded_at IS NULL, stored.team, incoming.team) AS team, birth_date, college,
           IF(player_id IS NULL, loaded_at, created_at) AS created_at, coalesce(loaded_at, updated_at) AS updated_at
    FROM players AS stored FULL JOIN incoming_players AS incoming USING (source, source_id)
)
