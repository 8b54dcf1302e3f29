-- uses: profiles
SELECT record.position AS position, positions, count(*) AS row_count FROM profiles GROUP BY ALL
