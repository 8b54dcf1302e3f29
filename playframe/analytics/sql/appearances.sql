-- Each distinct player and team named in a game's participant rows.
SELECT DISTINCT * FROM (
    SELECT game_id, unnest([player1_id, player2_id, player3_id]) AS player_id,
           unnest([player1_team_id, player2_team_id, player3_team_id]) AS team_id
    FROM play_participants
)
WHERE player_id <> 0 AND team_id <> 0
