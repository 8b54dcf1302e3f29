-- uses: log_rows
SELECT matchup, team, separator, opponent, count(*) AS row_count FROM log_rows GROUP BY ALL
