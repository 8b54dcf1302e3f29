-- uses: all_game_records as game_log, settled_games
SELECT * FROM settled_games
