-- uses: player_stints, players_on_court
SELECT game_id, player_id, team_id, minutes, coalesce(sum(scored), 0)::BIGINT AS points_for,
       coalesce(sum(allowed), 0)::BIGINT AS points_against, points_for - points_against AS plus_minus
FROM (
    SELECT game_id, player_id, team_id, sum(minutes) AS minutes
    FROM player_stints WHERE team_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN players_on_court USING (game_id, player_id, team_id)
GROUP BY game_id, player_id, team_id, minutes
