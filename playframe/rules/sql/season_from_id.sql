-- uses: log_rows
SELECT season_id, season, count(*) AS row_count FROM log_rows GROUP BY ALL
