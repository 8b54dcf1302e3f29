-- uses: team_form
SELECT team, season, row_number() OVER (PARTITION BY team, season ORDER BY min(game_no))::INT AS streak_no, won,
       count(*) AS games, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT *, game_no - row_number() OVER (PARTITION BY team, season, won ORDER BY game_no) AS island FROM team_form
)
GROUP BY team, season, won, island
