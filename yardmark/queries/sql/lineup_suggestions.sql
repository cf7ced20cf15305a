WITH
-- include: roster_places
,
-- include: outlook
, rostered AS (
    SELECT platform, league_key, team_index, position, player_id, name, expected, bool_or(starting) AS starts
    FROM roster_places JOIN outlook USING (source_id) GROUP BY ALL
), bench AS (
    SELECT *, row_number() OVER (PARTITION BY platform, league_key, team_index, position
                                 ORDER BY expected DESC, player_id) AS turn
    FROM rostered WHERE starts IS NOT TRUE
), starters AS (
    SELECT *, row_number() OVER (PARTITION BY platform, league_key, team_index, position
                                 ORDER BY expected, player_id) AS turn
    FROM rostered WHERE starts
)
SELECT platform, league_key, team_index, position, bench.player_id AS start_player_id, bench.name AS start_player,
       starters.player_id AS sit_player_id, starters.name AS sit_player,
       round(bench.expected - starters.expected, 6) AS gain
FROM bench JOIN starters USING (platform, league_key, team_index, position, turn)
WHERE gain > 0
