-- uses: shots
WITH located AS (
    SELECT team_id, made, floor(x_legacy / 20)::BIGINT AS cell_x, floor(y_legacy / 20)::BIGINT AS cell_y,
           avg(made::INT) OVER (PARTITION BY cell_x, cell_y) AS league_rate
    FROM shots WHERE team_id IS NOT NULL AND x_legacy IS NOT NULL AND y_legacy IS NOT NULL
)
SELECT team_id, cell_x, cell_y, count(*) AS attempts, count(*) FILTER (made) AS makes,
       avg(made::INT) AS make_rate, league_rate
FROM located
GROUP BY ALL
