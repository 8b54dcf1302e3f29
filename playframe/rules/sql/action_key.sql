SELECT game_id, action_number, game_id || printf('-%04d', action_number) AS action_id, count(*) AS row_count
FROM play_actions
GROUP BY ALL
