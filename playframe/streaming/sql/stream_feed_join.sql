SELECT DISTINCT a.game_id, a.seq, p.seq AS participant_seq, action_number,
       nullif(player1_id, 0) AS player1_id, nullif(player2_id, 0) AS player2_id, nullif(player3_id, 0) AS player3_id
FROM play_actions AS a JOIN play_participants AS p ON a.game_id = p.game_id AND action_number = eventnum
WHERE a.fetched_at BETWEEN p.fetched_at - INTERVAL 7 DAYS AND p.fetched_at + INTERVAL 7 DAYS
