-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^foul_') FROM plays_clean WHERE type = 'Foul'
