SELECT x_legacy, y_legacy, [x_legacy / 10, y_legacy / 10] AS location, count(*) AS row_count
FROM play_actions
GROUP BY ALL
