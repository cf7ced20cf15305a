WITH
-- include: merged_players
SELECT * FROM merged_players
