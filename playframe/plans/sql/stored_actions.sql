-- The decoded actions that belong to the game they were fetched for.
-- uses: raw_plays_v3
SELECT * FROM raw_plays_v3 WHERE request_key = 'EndPeriod=0&GameID=' || game_id || '&StartPeriod=0'
