-- uses: team_games
SELECT team, season, row_number() OVER schedule::INT AS game_no, game_id, date, won,
       (date - lag(date) OVER schedule)::INT AS days_since_last,
       count(*) OVER recent AS prior_games, count(*) FILTER (won) OVER recent AS prior_wins
FROM team_games
WHERE date IS NOT NULL AND season IS NOT NULL
WINDOW schedule AS (PARTITION BY team, season ORDER BY date, game_id),
       recent AS (PARTITION BY team, season ORDER BY date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
