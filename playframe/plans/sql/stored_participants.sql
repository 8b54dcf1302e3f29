-- The decoded participant rows that belong to the game they were fetched for.
-- uses: raw_plays_v2
SELECT * FROM raw_plays_v2 WHERE request_key = 'EndPeriod=0&GameID=' || game_id || '&StartPeriod=0'
