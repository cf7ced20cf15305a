WITH
-- include: offense_rows
SELECT team,
       avg(fantasy_points) FILTER (position = 'QB') AS qb, avg(fantasy_points) FILTER (position = 'RB') AS rb,
       avg(fantasy_points) FILTER (position = 'WR') AS wr, avg(fantasy_points) FILTER (position = 'TE') AS te
FROM offense_rows GROUP BY ALL
