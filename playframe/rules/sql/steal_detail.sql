-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^steal_') FROM plays_clean WHERE type = 'Steal'
