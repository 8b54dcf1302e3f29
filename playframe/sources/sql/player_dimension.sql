SELECT id AS player_id, full_name, is_active,
       (SELECT max(fetched_at) FROM player_records WHERE person_id = id) AS profile_fetched_at
FROM player_list
