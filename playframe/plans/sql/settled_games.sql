-- The newest home-side record of each game.
-- uses: home_records
SELECT * FROM home_records
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, home, away, winner, date, season) = 1
