-- uses: result_set_rows
SELECT endpoint, request_key, fetched_at, seq, texts['game_id'] AS game_id, integers['team_id'] AS team_id,
       integers['person_id'] AS person_id
FROM result_set_rows
