-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^jump_ball_') FROM plays_clean WHERE type = 'Jump Ball'
