-- uses: play_events
SELECT game_id, seq, period, team_id, a AS player_id,
       nullif(count(a) OVER (PARTITION BY game_id, a ORDER BY seq), 0) AS player_fouls,
       nullif(count(team_id + period) OVER (PARTITION BY game_id, team_id, period ORDER BY seq), 0)
           AS team_period_fouls,
       (player_fouls >= 6) IS TRUE AS fouled_out
FROM play_events
WHERE action_type = 'Foul' AND sub_type IS DISTINCT FROM 'Technical'
