player_documents AS (
    SELECT *, TRY_CAST(content AS JSON) AS doc FROM raw_player_files WHERE source IN ('espn', 'nfl', 'sleeper')
), members AS (
    SELECT file_id, member.id AS place, member.value AS record, member.type AS record_type
    FROM player_documents, json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY file_id, member.key ORDER BY member.id DESC) = 1
), files AS (
    SELECT *, coalesce(json_type(doc) = 'ARRAY' OR (json_type(doc) = 'OBJECT' AND source = 'sleeper'), false)
              AND file_id NOT IN (SELECT file_id FROM members WHERE record_type <> 'OBJECT') AS parsable
    FROM player_documents
), player_records AS (
    SELECT source, landed_at, file_id, place,
           record ->> (CASE source WHEN 'sleeper' THEN 'player_id' ELSE 'id' END) AS source_id,
           record ->> (CASE source WHEN 'espn' THEN 'fullName' WHEN 'nfl' THEN 'name' ELSE 'full_name' END) AS name,
           record ->> 'position' AS position,
           CASE WHEN source = 'nfl' THEN record ->> 'teamId'
                WHEN source = 'sleeper' THEN record ->> 'team'
                WHEN json_type(record, 'proTeamId') LIKE '%BIGINT' THEN record ->> 'proTeamId' END AS team
    FROM files JOIN members USING (file_id) WHERE parsable
    UNION ALL BY NAME
    SELECT source, landed_at, file_id FROM files WHERE NOT parsable
)
