-- uses: settled_games
SELECT least(home, away) AS team_a, greatest(home, away) AS team_b, count(*) AS games,
       count(*) FILTER (winner = least(home, away)) AS a_wins,
       count(*) FILTER (winner = greatest(home, away)) AS b_wins,
       max(date) AS last_date, last(winner ORDER BY date, game_id) AS last_winner
FROM settled_games
WHERE home <> away AND date IS NOT NULL
GROUP BY ALL
