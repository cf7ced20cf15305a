WITH
-- include: player_records
SELECT source_id, name, position, team AS team_id, source FROM player_records
