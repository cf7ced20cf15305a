WITH labelled AS (
    SELECT player_id, name, position, team,
           name || ' (' || coalesce(position, 'None') || ' - ' || coalesce(team, 'None') || ')' AS label
    FROM players
)
SELECT *, (SELECT min(player_id) FROM players WHERE players.name = split_part(label, ' (', 1)) AS resolved_player_id
FROM labelled ORDER BY name, player_id
