-- uses: plays_clean
SELECT game_id, seq, COLUMNS('^substitution_') FROM plays_clean WHERE type = 'Substitution'
