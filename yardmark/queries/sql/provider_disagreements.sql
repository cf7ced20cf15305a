SELECT name, count(DISTINCT a.player_id) AS record_count, count(DISTINCT a.source) AS source_count,
       count(*) FILTER (a.source <> b.source AND nullif(a.position, '') <> nullif(b.position, '')) > 0
           AS position_conflict,
       count(*) FILTER (a.source <> b.source AND 'espn' NOT IN (a.source, b.source)
                        AND nullif(a.team, '') <> nullif(b.team, '')) > 0 AS team_conflict
FROM players AS a JOIN players AS b USING (name)
WHERE a.source IS NOT NULL
GROUP BY name HAVING position_conflict OR team_conflict
