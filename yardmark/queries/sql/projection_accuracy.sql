WITH actuals AS (
    SELECT player_id, season, week, sum(fantasy_points) AS actual FROM player_stats GROUP BY ALL
), forecasts AS (
    SELECT player_id, season, week, source, avg(projected_points) AS forecast FROM projections GROUP BY ALL
), pairs AS (
    SELECT season, forecasts.source, position, forecast - actual AS miss
    FROM forecasts JOIN actuals USING (player_id, season, week) JOIN players USING (player_id)
    WHERE forecasts.source IS NOT NULL AND miss IS NOT NULL
)
SELECT season, source, position, count(*) AS pair_count, IF(abs(avg(miss)) <= 1e-9, 0, avg(miss)) AS bias,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM pairs GROUP BY ALL
