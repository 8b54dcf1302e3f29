-- uses: last_fetch
SELECT game_id, count(*) AS row_count,
       count(*) FILTER (separator = 'vs.') AS home_rows, count(*) FILTER (separator = '@') AS away_rows,
       count(*) FILTER (wl = 'W') AS wins, count(*) FILTER (wl = 'L') AS losses,
       CASE WHEN wins = 0 AND losses = 0 THEN 'unfinished'
            WHEN [row_count, home_rows, away_rows] <> [2, 1, 1] THEN 'bad_sides'
            WHEN [wins, losses] <> [1, 1] THEN 'bad_result'
            ELSE 'ok' END AS status
FROM last_fetch
GROUP BY game_id
