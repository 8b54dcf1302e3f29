-- One row per play and player whose stint covers it, with the play's points for and against that player.
-- uses: player_stints, timeline
SELECT DISTINCT stint.game_id, seq, player_id, stint.team_id,
       if(play.team_id = stint.team_id, points, 0) AS scored, if(play.team_id <> stint.team_id, points, 0) AS allowed
FROM player_stints AS stint
JOIN timeline AS play ON play.game_id = stint.game_id AND seq > start_seq AND seq <= end_seq
WHERE stint.team_id IS NOT NULL
