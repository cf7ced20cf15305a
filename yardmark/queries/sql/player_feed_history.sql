WITH
-- include: player_records
, sightings AS (
    SELECT * FROM player_records WHERE source_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, source_id, landed_at ORDER BY file_id DESC, place DESC) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY [name, position, team] IS DISTINCT FROM
            lag([name, position, team]) OVER (PARTITION BY source, source_id ORDER BY landed_at)
)
SELECT source, source_id, (row_number() OVER history)::INT AS version_no, name, position, team,
       landed_at AS valid_from, lead(landed_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY source, source_id ORDER BY landed_at)
