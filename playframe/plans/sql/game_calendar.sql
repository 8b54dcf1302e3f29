-- uses: log_rows
SELECT game_id, max(date) AS date, max(season) AS season FROM log_rows GROUP BY game_id
