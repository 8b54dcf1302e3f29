-- The exact counts that approx_active_players estimates.
-- uses: game_calendar
SELECT coalesce(team_id::VARCHAR, 'all') AS team, coalesce(season::VARCHAR, 'all') AS season,
       count(DISTINCT person_id) AS players, count(DISTINCT game_id) AS games
FROM play_actions JOIN game_calendar USING (game_id)
WHERE team_id <> 0 AND person_id <> 0 AND season IS NOT NULL
GROUP BY CUBE (team_id, season)
ORDER BY ALL
