-- include: merged_teams
, code_ids AS (
    SELECT abbreviation, min(team_id) AS team_id FROM merged_teams
    WHERE length(abbreviation) BETWEEN 1 AND 10 GROUP BY ALL
), incoming_games AS (
    SELECT home.team_id AS home_team_id, away.team_id AS away_team_id, game_date, season, week,
           first(stadium ORDER BY seq) AS stadium, first(weather ORDER BY seq) AS weather,
           last(home_score ORDER BY seq) AS home_score, last(away_score ORDER BY seq) AS away_score,
           TIMESTAMP '2023-11-14 04:00:00' AS loaded_at
    FROM unified_games AS feed
    JOIN code_ids AS home ON feed.home_team_id = home.abbreviation
    JOIN code_ids AS away ON feed.away_team_id = away.abbreviation
    WHERE coalesce(length(stadium), 0) <= 100 AND coalesce(length(weather), 0) <= 100
    GROUP BY ALL
), merged_games AS (
    SELECT game_id AS stored_id,
           coalesce(s.home_team_id, i.home_team_id) AS home_team_id,
           coalesce(s.away_team_id, i.away_team_id) AS away_team_id,
           coalesce(s.game_date, i.game_date) AS game_date,
           coalesce(s.season, i.season) AS season, coalesce(s.week, i.week) AS week,
           IF(game_id IS NULL, i.stadium, s.stadium) AS stadium,
           IF(game_id IS NULL, weather, weather_conditions) AS weather_conditions,
           IF(loaded_at IS NULL, s.home_score, i.home_score) AS home_score,
           IF(loaded_at IS NULL, s.away_score, i.away_score) AS away_score,
           IF(game_id IS NULL, loaded_at, created_at) AS created_at, coalesce(loaded_at, updated_at) AS updated_at
    FROM games AS s FULL JOIN incoming_games AS i
      ON s.home_team_id = i.home_team_id AND s.away_team_id = i.away_team_id
     AND s.game_date IS NOT DISTINCT FROM i.game_date
     AND s.season IS NOT DISTINCT FROM i.season AND s.week IS NOT DISTINCT FROM i.week
)
