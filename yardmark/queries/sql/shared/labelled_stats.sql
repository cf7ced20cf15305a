labelled_stats AS (
    SELECT *, stat_type || ': ' || regexp_replace((value + 0)::VARCHAR, '\.0$', '') AS label FROM player_stats
)
