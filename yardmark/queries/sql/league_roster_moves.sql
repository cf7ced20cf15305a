WITH
-- include: envelopes
,
-- include: sleeper_ids
, snapshots AS (
    SELECT source AS platform, data ->> 'league_id' AS league_key, sent_at AS moved_at, data -> 'teams' AS teams
    FROM envelopes
    WHERE topic = 'fantasy-transactions' AND source || '/' || type IN ('yahoo/league_data', 'sleeper/league')
      AND league_key IS NOT NULL AND sent_at IS NOT NULL AND json_type(data, 'teams') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY source, league_key, sent_at ORDER BY message_id DESC) = 1
), rosters AS (
    SELECT platform, league_key, moved_at, TRY_CAST(team.value ->> 'team_no' AS INT) AS team_no,
           team.value -> 'roster' AS roster
    FROM snapshots, json_each(teams) AS team
    WHERE json_type(team.value, 'team_no') LIKE '%BIGINT' AND json_type(team.value, 'roster') = 'ARRAY'
), holds AS (
    SELECT platform, league_key, moved_at, entry.value ->> 'player_id' AS source_id, min(team_no) AS to_team_no
    FROM rosters, json_each(roster) AS entry WHERE source_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT platform, league_key, source_id, moved_at, to_team_no, lag(to_team_no) OVER player AS from_team_no,
           row_number() OVER player AS turn
    FROM snapshots JOIN (SELECT DISTINCT platform, league_key, source_id FROM holds) USING (platform, league_key)
    LEFT JOIN holds USING (platform, league_key, moved_at, source_id)
    WINDOW player AS (PARTITION BY platform, league_key, source_id ORDER BY moved_at)
), changes AS (
    SELECT *, lag(moved_at) OVER (PARTITION BY platform, league_key, source_id ORDER BY moved_at) AS changed_before
    FROM grid WHERE from_team_no IS DISTINCT FROM to_team_no
)
SELECT platform, league_key, source_id, moved_at, player_id,
       CASE WHEN from_team_no IS NULL THEN 'add' WHEN to_team_no IS NULL THEN 'drop' ELSE 'transfer' END AS move_type,
       from_team_no, to_team_no, IF(from_team_no IS NULL, NULL, changed_before) AS held_since
FROM changes LEFT JOIN sleeper_ids USING (source_id) WHERE turn > 1
