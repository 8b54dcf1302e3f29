-- uses: games_clean
SELECT * FROM games_clean WHERE season >= 1996
