-- include: shown_players
, offense_rows AS (
    SELECT * FROM player_stats JOIN shown_players USING (player_id)
    WHERE season = 2023 AND position IN ('QB', 'RB', 'WR', 'TE')
)
