-- uses: player_box_scores, game_calendar
SELECT season, stat, player_id, sum(amount)::BIGINT AS total,
       rank() OVER (PARTITION BY season, stat ORDER BY sum(amount) DESC)::INT AS place
FROM (
    SELECT season, player_id, unnest(['points', 'rebounds', 'assists', 'steals', 'blocks']) AS stat,
           unnest([points, rebounds, assists, steals, blocks]) AS amount
    FROM player_box_scores JOIN game_calendar USING (game_id) WHERE season IS NOT NULL
)
GROUP BY season, stat, player_id
QUALIFY total > 0 AND place <= 10
