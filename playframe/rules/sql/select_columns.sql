SELECT column_name, CASE WHEN value IS NULL THEN 'missing' WHEN value = 0 THEN 'nulled' ELSE 'kept' END AS effect,
       count(*) AS row_count
FROM play_participants UNPIVOT INCLUDE NULLS (value FOR column_name IN (player1_id, player2_id, player3_id))
GROUP BY ALL
