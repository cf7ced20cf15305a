WITH code_ids AS (SELECT abbreviation, min(team_id) AS team_id FROM teams GROUP BY ALL)
SELECT feed.* REPLACE (home.team_id AS home_team_id, away.team_id AS away_team_id),
       (SELECT min(game_id) FROM games
        WHERE games.home_team_id = home.team_id AND games.away_team_id = away.team_id
          AND games.game_date IS NOT DISTINCT FROM feed.game_date
          AND games.season IS NOT DISTINCT FROM feed.season AND games.week IS NOT DISTINCT FROM feed.week) AS game_id
FROM unified_games AS feed
JOIN code_ids AS home ON feed.home_team_id = home.abbreviation
JOIN code_ids AS away ON feed.away_team_id = away.abbreviation
