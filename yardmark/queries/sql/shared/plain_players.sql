plain_players AS (
    SELECT *, regexp_replace(
        trim(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), ' +', ' ', 'g'
    ) AS plain_name
    FROM players
)
