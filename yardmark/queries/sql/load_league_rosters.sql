WITH
-- include: roster_places
,
-- include: sleeper_ids
SELECT platform, league_key, team_index, roster_index, league_name, team_name, source_id, player_id, starting,
       roster_position
FROM roster_places LEFT JOIN sleeper_ids USING (source_id)
