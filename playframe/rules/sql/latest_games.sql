-- uses: settled_games
SELECT * FROM settled_games WHERE date IS NOT NULL ORDER BY date DESC, game_id LIMIT 30
