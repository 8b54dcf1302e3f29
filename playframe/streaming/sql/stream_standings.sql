-- uses: log_rows
SELECT season, team_id, count(*) FILTER (wl = 'W') AS wins, count(*) FILTER (wl = 'L') AS losses
FROM (
    SELECT * FROM log_rows
    WHERE team_id IS NOT NULL AND season IS NOT NULL AND wl IN ('W', 'L')
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC, wl DESC, season DESC) = 1
)
GROUP BY season, team_id
