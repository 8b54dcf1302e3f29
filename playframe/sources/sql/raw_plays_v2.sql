-- uses: result_set_rows
SELECT request_key, seq, texts['game_id'] AS game_id, integers['eventnum'] AS eventnum,
       integers['player1_id'] AS player1_id, integers['player1_team_id'] AS player1_team_id,
       integers['player2_id'] AS player2_id, integers['player2_team_id'] AS player2_team_id,
       integers['player3_id'] AS player3_id, integers['player3_team_id'] AS player3_team_id
FROM result_set_rows
WHERE endpoint = 'playbyplayv2' AND is_answer
