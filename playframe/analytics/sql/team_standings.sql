-- uses: team_games
SELECT *, rank() OVER (PARTITION BY season ORDER BY win_pct DESC)::INT AS season_rank
FROM (
    SELECT season, team, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           count(*) FILTER (at_home AND won) AS home_wins, count(*) FILTER (at_home AND NOT won) AS home_losses,
           wins / count(*) AS win_pct
    FROM team_games WHERE season IS NOT NULL GROUP BY season, team
)
