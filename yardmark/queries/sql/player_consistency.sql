WITH scores AS (
    SELECT player_id, season, round(sum(fantasy_points), 6) AS score FROM player_stats
    WHERE player_id IS NOT NULL AND season IS NOT NULL AND game_id IS NOT NULL AND fantasy_points IS NOT NULL
    GROUP BY player_id, season, game_id
)
SELECT player_id, season, count(*) AS game_count, round(avg(score), 6) AS mean_points,
       round(stddev_samp(score), 6) AS stddev_points, round(quantile_cont(score, 0.25), 6) AS floor_points,
       round(quantile_cont(score, 0.5), 6) AS median_points, round(quantile_cont(score, 0.75), 6) AS ceiling_points
FROM scores GROUP BY ALL
