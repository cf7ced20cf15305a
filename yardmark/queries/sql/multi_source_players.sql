WITH
-- include: player_records
SELECT name, position, count(DISTINCT source) AS source_count, string_agg(source, ',' ORDER BY source) AS sources
FROM player_records GROUP BY ALL HAVING source_count > 1 ORDER BY source_count DESC
