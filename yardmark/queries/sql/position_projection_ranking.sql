WITH
-- include: consensus
SELECT row_number() OVER (ORDER BY round(avg_projection, 6) DESC, player_name, team)::INT AS rank,
       * EXCLUDE (source_count)
FROM consensus WHERE position = 'WR' ORDER BY rank
