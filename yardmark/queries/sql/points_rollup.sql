WITH
-- include: shown_players
SELECT CASE grouping(conference, division, team_id)
           WHEN 0 THEN 'team' WHEN 1 THEN 'division' WHEN 3 THEN 'conference' ELSE 'season' END AS grouping_level,
       season, conference, division, team_id, count(*) AS stat_rows, count(DISTINCT player_id) AS player_count,
       round(sum(fantasy_points), 6) AS fantasy_points
FROM player_stats JOIN players USING (player_id) LEFT JOIN clubs ON team = abbreviation
WHERE season IS NOT NULL
GROUP BY season, ROLLUP (conference, division, team_id)
