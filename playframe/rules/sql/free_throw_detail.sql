-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^free_throw_') FROM plays_clean WHERE type = 'Free Throw'
