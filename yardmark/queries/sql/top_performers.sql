WITH
-- include: shown_players
,
-- include: labelled_stats
, totals AS (
    SELECT player_name, position, team, round(sum(fantasy_points), 6) AS fantasy_points,
           string_agg(label, ', ' ORDER BY label) AS key_stats
    FROM labelled_stats JOIN shown_players USING (player_id) WHERE season = 2023 AND week = 10 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY fantasy_points DESC NULLS FIRST, player_name, position, team)::INT AS rank, *
FROM totals ORDER BY rank LIMIT 10
