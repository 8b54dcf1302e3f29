SELECT fetched_at, person_id AS player_id, school AS college, country FROM player_records
