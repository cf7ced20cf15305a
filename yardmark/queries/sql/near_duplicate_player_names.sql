WITH
-- include: plain_players
, spellings AS (
    SELECT position, plain_name AS name, count(*) AS records FROM plain_players WHERE position IS NOT NULL GROUP BY ALL
), deletions AS (
    SELECT position, name, records, place, left(name, place - 1) || substr(name, place + 1) AS shortened
    FROM spellings, unnest(range(1, length(name) + 1)) AS places(place)
), matches AS (
    SELECT position, a.name AS one, b.name AS other
    FROM deletions AS a JOIN deletions AS b USING (position, place, shortened)
    UNION SELECT position, name, shortened FROM deletions
    UNION SELECT position, shortened, name FROM deletions
)
SELECT matches.position, one AS name_a, other AS name_b, a.records AS records_a, b.records AS records_b
FROM matches
JOIN spellings AS a ON a.position = matches.position AND a.name = one
JOIN spellings AS b ON b.position = matches.position AND b.name = other
WHERE one < other
