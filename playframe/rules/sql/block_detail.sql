-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^block_') FROM plays_clean WHERE type = 'Block'
