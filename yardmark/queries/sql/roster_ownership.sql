WITH
-- include: roster_places
SELECT source_id, count(DISTINCT [platform, league_key]) AS rostered_leagues,
       count(DISTINCT [platform, league_key]) FILTER (starting) AS started_leagues,
       rostered_leagues / (SELECT count(*) FROM snapshots) AS rostered_share,
       started_leagues / (SELECT count(*) FROM snapshots) AS started_share
FROM roster_places WHERE source_id IS NOT NULL GROUP BY source_id
