-- uses: shots
SELECT game_id, seq, date, season, (SELECT abbreviation FROM team_list WHERE id = team_id) AS team, a AS player_id,
       (SELECT last(position ORDER BY fetched_at) FROM player_records WHERE person_id = a) AS position,
       shot_value, made, distance
FROM shots
