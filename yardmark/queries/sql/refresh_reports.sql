WITH
-- include: open_reports
, season_rows AS (
    SELECT * FROM player_stats JOIN shown_players USING (player_id)
    WHERE season = 2022 AND position IN ('QB', 'RB', 'WR', 'TE')
), listing AS (
    SELECT * FROM projections JOIN shown_players USING (player_id) WHERE season = 2022 AND week = 17 AND position = 'RB'
), projected AS (
    SELECT DISTINCT player_name, team FROM listing
    WHERE team IS NOT NULL AND source IS NOT NULL AND projected_points IS NOT NULL
), hurt AS (
    SELECT * FROM open_reports WHERE position = 'RB'
)
SELECT 'top_performers' AS report, least(count(DISTINCT [player_name, team]), 10) AS row_count
FROM season_rows WHERE week = 17 AND position = 'RB'
UNION ALL SELECT 'team_offense', count(DISTINCT [team]) FROM season_rows
UNION ALL SELECT 'team_position_value', count(DISTINCT [team, position]) FROM season_rows
UNION ALL SELECT 'upcoming_projections', count(*) FROM listing
UNION ALL SELECT 'projection_consensus', count(*) FROM projected
UNION ALL SELECT 'top_projections', least(count(*), 15) FROM projected
UNION ALL SELECT 'injury_report', count(*) FROM hurt
UNION ALL
SELECT 'injury_status_counts', count(DISTINCT game_status) FROM hurt
WHERE game_status IN ('Out', 'Doubtful', 'Questionable', 'Probable')
UNION ALL SELECT 'most_injured_teams', least(count(DISTINCT team), 10) FROM hurt
