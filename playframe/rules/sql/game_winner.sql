-- uses: log_rows
SELECT matchup, wl, CASE wl WHEN 'W' THEN team WHEN 'L' THEN opponent END AS winner, count(*) AS row_count
FROM log_rows
GROUP BY ALL
