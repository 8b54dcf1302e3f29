-- uses: raw_games, answers
SELECT raw_games.*, fetched_at FROM raw_games JOIN answers USING (request_key) WHERE endpoint = 'leaguegamefinder'
