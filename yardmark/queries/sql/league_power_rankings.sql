WITH
-- include: roster_places
,
-- include: outlook
, starters AS (
    SELECT DISTINCT platform, league_key, team_index, source_id, expected
    FROM roster_places JOIN outlook USING (source_id) WHERE starting AND projected
), rated AS (
    SELECT platform, league_key, team_index, team ->> 'team_name' AS team_name,
           IF(json_type(team, 'wins') LIKE '%BIGINT', team ->> 'wins', NULL)::INT AS wins,
           IF(json_type(team, 'losses') LIKE '%BIGINT', team ->> 'losses', NULL)::INT AS losses,
           count(source_id) AS projected_starters, round(coalesce(sum(expected), 0), 6) AS expected_points
    FROM league_teams LEFT JOIN starters USING (platform, league_key, team_index) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY platform, league_key ORDER BY expected_points DESC)::INT AS power_rank FROM rated
