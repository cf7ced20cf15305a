WITH RECURSIVE
-- include: plain_players
, links AS (
    SELECT a.player_id AS one, b.player_id AS other FROM players AS a JOIN players AS b USING (source, source_id)
    UNION SELECT a.player_id, b.player_id FROM plain_players AS a JOIN plain_players AS b USING (plain_name, position)
    UNION SELECT a.player_id, b.player_id FROM players AS a JOIN players AS b USING (birth_date, college, position)
), reachable(player_id, reached) AS (
    SELECT player_id, player_id FROM players
    UNION SELECT player_id, other FROM reachable JOIN links ON reached = one
), clustered AS (
    SELECT player_id, source, min(reached) AS cluster_id FROM reachable JOIN players USING (player_id) GROUP BY ALL
)
SELECT player_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(DISTINCT source) OVER (PARTITION BY cluster_id) AS source_count
FROM clustered
