allowed AS (
    SELECT player_stats.season, IF(team = home.abbreviation, away.team_id, home.team_id) AS team_id, position,
           count(DISTINCT game_id) AS game_count, round(sum(fantasy_points), 6) AS points_allowed
    FROM player_stats JOIN players USING (player_id) JOIN games USING (game_id)
    JOIN teams AS home ON home_team_id = home.team_id JOIN teams AS away ON away_team_id = away.team_id
    WHERE fantasy_points IS NOT NULL AND player_stats.season IS NOT NULL AND position IN ('QB', 'RB', 'WR', 'TE')
      AND coalesce(team = home.abbreviation, false) <> coalesce(team = away.abbreviation, false)
    GROUP BY ALL
)
