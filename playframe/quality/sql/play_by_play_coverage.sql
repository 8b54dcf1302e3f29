-- uses: games_clean
SELECT *, CASE WHEN actions > 0 AND participant_rows > 0 THEN 'both'
               WHEN actions > 0 THEN 'actions_only'
               WHEN participant_rows > 0 THEN 'participants_only'
               ELSE 'none' END AS coverage
FROM (
    SELECT *, (SELECT count(DISTINCT seq) FROM play_actions WHERE game_id = games.game_id) AS actions,
           (SELECT count(DISTINCT seq) FROM play_participants WHERE game_id = games.game_id) AS participant_rows
    FROM (SELECT game_id, max(season) AS season FROM games_clean WHERE season >= 1996 GROUP BY game_id) AS games
)
