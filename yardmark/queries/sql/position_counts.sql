WITH
-- include: player_records
SELECT position, count(*) AS player_count FROM player_records GROUP BY ALL ORDER BY player_count DESC
