-- uses: player_box_scores, game_calendar
SELECT player_id, if(grouping(season) = 1, 'career', coalesce(season::VARCHAR, 'unknown')) AS span, full_name,
       count(*) AS games, sum(points)::BIGINT AS points, sum(rebounds)::BIGINT AS rebounds,
       sum(assists)::BIGINT AS assists, avg(points) AS points_per_game,
       sum(points) / nullif(2 * (sum(fga) + 0.44::DOUBLE * sum(fta)), 0) AS true_shooting
FROM player_box_scores LEFT JOIN game_calendar USING (game_id) LEFT JOIN player_list ON id = player_id
GROUP BY player_id, full_name, ROLLUP (season)
