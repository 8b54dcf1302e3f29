-- uses: profiles
SELECT record.birthdate, birthday, count(*) AS row_count FROM profiles GROUP BY ALL
