-- uses: result_set_rows
SELECT request_key, seq, integers['person_id'] AS person_id, texts['first_name'] AS first_name,
       texts['last_name'] AS last_name, texts['school'] AS school, texts['birthdate'] AS birthdate,
       texts['country'] AS country, texts['height'] AS height, texts['weight'] AS weight,
       texts['position'] AS position, integers['from_year'] AS from_year, integers['to_year'] AS to_year,
       texts['draft_year'] AS draft_year, texts['draft_number'] AS draft_number, texts['nba_flag'] AS nba_flag
FROM result_set_rows
WHERE endpoint = 'commonplayerinfo' AND is_answer
