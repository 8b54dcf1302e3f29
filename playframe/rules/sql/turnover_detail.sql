-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^turnover_') FROM plays_clean WHERE type = 'Turnover'
