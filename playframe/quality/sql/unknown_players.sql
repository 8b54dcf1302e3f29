SELECT * FROM (
    SELECT player_id, player_id IN (SELECT id FROM player_list) AS in_list,
           player_id IN (SELECT person_id FROM player_records) AS has_profile,
           count(*) AS mentions, count(DISTINCT game_id) AS games
    FROM (
        SELECT game_id, unnest([player1_id, player2_id, player3_id]) AS player_id
        FROM (SELECT DISTINCT * FROM play_participants)
    )
    WHERE player_id <> 0
    GROUP BY player_id
)
WHERE NOT in_list OR NOT has_profile
