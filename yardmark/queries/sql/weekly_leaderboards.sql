WITH
-- include: shown_players
, totals AS (
    SELECT season, week, player_name, position, team, round(sum(fantasy_points), 6) AS fantasy_points
    FROM player_stats JOIN shown_players USING (player_id)
    WHERE season IS NOT NULL AND week BETWEEN 1 AND 17 GROUP BY ALL
), choices AS (
    SELECT *, 'All' AS position_choice FROM totals
    UNION ALL SELECT *, position FROM totals WHERE position IN ('QB', 'RB', 'WR', 'TE', 'K', 'DEF')
)
SELECT season, week, position_choice,
       row_number() OVER (PARTITION BY season, week, position_choice
                          ORDER BY fantasy_points DESC NULLS FIRST, player_name, position, team)::INT AS rank,
       player_name, position, team, fantasy_points
FROM choices QUALIFY rank <= 10
