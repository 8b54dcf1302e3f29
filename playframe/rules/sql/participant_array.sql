SELECT game_id, eventnum AS action_number,
       first([nullif(player1_id, 0), nullif(player2_id, 0), nullif(player3_id, 0)] ORDER BY seq) AS players,
       count(DISTINCT seq) AS candidates
FROM play_participants
WHERE eventnum IS NOT NULL
GROUP BY game_id, eventnum
