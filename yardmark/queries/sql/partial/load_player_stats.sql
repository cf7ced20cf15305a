WITH
-- include: merged_stats
SELECT * FROM merged_stats
