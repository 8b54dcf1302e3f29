-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^shot_') FROM plays_clean WHERE type = 'Shot'
