-- uses: play_events, game_calendar
SELECT *, points > 0 AS made, sqrt(coalesce(x_legacy, 0) ^ 2 + coalesce(y_legacy, 0) ^ 2) / 10 AS distance
FROM play_events LEFT JOIN game_calendar USING (game_id)
WHERE action_type IN ('Made Shot', 'Missed Shot')
