-- uses: profiles
SELECT record.first_name, record.last_name, name, count(*) AS row_count FROM profiles GROUP BY ALL
