-- The finished home-side rows of the game log.
-- uses: log_rows
SELECT date, team AS home, opponent AS away, if(wl = 'W', team, opponent) AS winner, game_id, season, fetched_at
FROM log_rows
WHERE separator = 'vs.' AND wl IN ('W', 'L')
