-- The archived player records, and the stored ones, which have a request_key.
-- uses: raw_players, answers
SELECT * FROM main.player_records
UNION ALL BY NAME
SELECT raw_players.*, fetched_at FROM raw_players JOIN answers USING (request_key)
WHERE endpoint = 'commonplayerinfo' AND person_id IS NOT NULL
