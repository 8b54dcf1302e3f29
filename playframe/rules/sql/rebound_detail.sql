-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^rebound_') FROM plays_clean WHERE type = 'Rebound'
