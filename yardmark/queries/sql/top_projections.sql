WITH
-- include: consensus
SELECT row_number() OVER (ORDER BY round(avg_projection, 6) DESC, player_name, position, team)::INT AS rank,
       * EXCLUDE (source_count)
FROM consensus ORDER BY rank LIMIT 15
