WITH
-- include: labelled_stats
SELECT player_id, week, round(sum(fantasy_points), 6) AS fantasy_points, string_agg(label, ', ' ORDER BY label) AS stats
FROM labelled_stats WHERE season = 2023 AND player_id IS NOT NULL GROUP BY ALL
