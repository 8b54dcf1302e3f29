-- uses: home_records
SELECT game_id, fetched_at, lag(fetched_at) OVER game AS previous_at, lag(winner) OVER game AS previous_winner, winner
FROM (
    SELECT * FROM home_records
    QUALIFY row_number() OVER (PARTITION BY game_id, fetched_at ORDER BY home, away, winner, date, season) = 1
)
WINDOW game AS (PARTITION BY game_id ORDER BY fetched_at)
QUALIFY previous_at IS NOT NULL AND winner IS DISTINCT FROM previous_winner
