WITH
-- include: game_sides
, records AS (
    SELECT season, team_id, conference, division,
           count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses,
           count(*) FILTER (own = other) AS ties, sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against,
           (wins + ties / 2) / count(*) AS win_share
    FROM game_sides LEFT JOIN teams USING (team_id) GROUP BY season, team_id, conference, division
)
SELECT *, IF(conference IS NULL OR division IS NULL, NULL,
             rank() OVER (PARTITION BY season, conference, division ORDER BY win_share DESC))::INT AS division_rank
FROM records
