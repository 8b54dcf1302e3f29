-- uses: log_rows
SELECT game_date, date, count(*) AS row_count FROM log_rows GROUP BY ALL
