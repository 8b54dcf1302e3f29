-- uses: timeline
SELECT type, points, count(*) AS row_count FROM timeline GROUP BY ALL
