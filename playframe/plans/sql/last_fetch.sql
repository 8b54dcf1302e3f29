-- The distinct log rows of each game's newest fetch.
-- uses: log_rows
SELECT DISTINCT * FROM log_rows QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_id)
