-- uses: settled_games
SELECT * FROM settled_games ORDER BY date DESC NULLS FIRST, game_id
