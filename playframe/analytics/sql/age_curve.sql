-- uses: player_box_scores, game_calendar, players_clean
SELECT coalesce(positions[1], 'unknown') AS position,
       (year(date) - year(birthday) - (strftime(date, '%m%d') < strftime(birthday, '%m%d'))::INT)::INT AS age,
       count(DISTINCT player_id) AS players, count(*) AS player_games, avg(points) AS points_per_game,
       avg(rebounds) AS rebounds_per_game, avg(assists) AS assists_per_game
FROM player_box_scores JOIN game_calendar USING (game_id) JOIN players_clean USING (player_id)
WHERE date >= birthday
GROUP BY ALL
