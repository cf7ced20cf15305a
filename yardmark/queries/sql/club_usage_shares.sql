WITH ballots AS (
    SELECT DISTINCT name, position, numbered.team AS number, coded.team AS code
    FROM players AS numbered JOIN players AS coded USING (name, position)
    WHERE numbered.source = 'espn' AND numbered.team <> '' AND coded.source IN ('nfl', 'sleeper') AND coded.team <> ''
), meanings AS (
    SELECT number, code FROM ballots GROUP BY number, code
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY count(*) DESC, code) = 1
), signed AS (
    SELECT player_id, position, IF(source <> 'espn', team, code) AS team
    FROM players LEFT JOIN meanings ON team = number
), own AS (
    SELECT player_id, season, position, team,
           coalesce(sum(value) FILTER (stat_type = 'rushing_yards'), 0) AS rushed,
           coalesce(sum(value) FILTER (stat_type = 'receptions'), 0) AS caught,
           coalesce(sum(value) FILTER (stat_type = 'receiving_yards'), 0) AS received
    FROM player_stats JOIN signed USING (player_id)
    WHERE season IS NOT NULL AND position IN ('QB', 'RB', 'WR', 'TE') AND team <> ''
      AND stat_type IN ('rushing_yards', 'receptions', 'receiving_yards')
    GROUP BY ALL
)
SELECT player_id, season, position, team,
       rushed / nullif(sum(rushed) OVER club, 0) AS rushing_yards_share,
       caught / nullif(sum(caught) OVER club, 0) AS receptions_share,
       received / nullif(sum(received) OVER club, 0) AS receiving_yards_share
FROM own WINDOW club AS (PARTITION BY season, team)
