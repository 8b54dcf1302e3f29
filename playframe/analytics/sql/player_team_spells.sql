-- uses: appearances, game_calendar
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(game_no))::INT AS spell_no, team_id,
       min(date) AS first_date, max(date) AS last_date, count(*) AS games
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date, game_id) AS game_no,
           game_no - row_number() OVER (PARTITION BY player_id, team_id ORDER BY date, game_id) AS island
    FROM (SELECT game_id, player_id, min(team_id) AS team_id FROM appearances GROUP BY ALL)
    JOIN game_calendar USING (game_id)
    WHERE date IS NOT NULL
)
GROUP BY player_id, team_id, island
