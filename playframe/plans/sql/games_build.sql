-- uses: stored_game_log as game_log, games_clean
SELECT * FROM games_clean
