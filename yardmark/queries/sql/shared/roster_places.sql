-- include: envelopes
, snapshots AS (
    SELECT source AS platform, data ->> 'league_id' AS league_key, data ->> 'name' AS league_name, data
    FROM envelopes
    WHERE topic = 'fantasy-transactions' AND source || '/' || type IN ('yahoo/league_data', 'sleeper/league')
      AND league_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, league_key ORDER BY received_at DESC, message_id DESC) = 1
), league_teams AS (
    SELECT platform, league_key, league_name, element.key::INT + 1 AS team_index, element.value AS team
    FROM snapshots, json_each(data -> 'teams') AS element
    WHERE json_type(data, 'teams') = 'ARRAY'
), roster_places AS (
    SELECT platform, league_key, team_index, element.key::INT + 1 AS roster_index, league_name,
           team ->> 'team_name' AS team_name, element.value ->> 'player_id' AS source_id,
           CASE (element.value -> 'starting')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS starting,
           element.value ->> 'roster_position' AS roster_position
    FROM league_teams, json_each(team -> 'roster') AS element
    WHERE json_type(team, 'roster') = 'ARRAY'
)
