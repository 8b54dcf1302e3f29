-- uses: profiles
SELECT record.height, profiles.height AS inches, count(*) AS row_count FROM profiles GROUP BY ALL
