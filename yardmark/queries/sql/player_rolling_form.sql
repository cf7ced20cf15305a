WITH weekly AS (
    SELECT player_id, season, week, sum(fantasy_points) AS total FROM player_stats
    WHERE player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL AND fantasy_points IS NOT NULL GROUP BY ALL
)
SELECT player_id, season, week, round(total, 6) AS points,
       round(avg(total) OVER (so_far RANGE BETWEEN 3 PRECEDING AND CURRENT ROW), 6) AS rolling_avg,
       round(sum(total) OVER so_far, 6) AS season_total, round(total - lag(total) OVER so_far, 6) AS points_change
FROM weekly WINDOW so_far AS (PARTITION BY player_id, season ORDER BY week)
