WITH
-- include: consensus
SELECT * EXCLUDE (avg_projection, source_count) FROM consensus
