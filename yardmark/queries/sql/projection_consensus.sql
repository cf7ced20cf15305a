WITH
-- include: consensus
SELECT * FROM consensus
