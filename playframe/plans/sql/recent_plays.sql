-- uses: plays_build, games_build
SELECT * FROM plays_build
WHERE game_id IN (SELECT game_id FROM games_build ORDER BY date DESC NULLS FIRST, game_id LIMIT 30)
