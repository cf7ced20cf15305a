-- include: shown_players
, open_reports AS (
    SELECT * FROM injuries JOIN shown_players USING (player_id) WHERE return_date IS NULL
)
