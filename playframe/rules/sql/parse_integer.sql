-- uses: profiles
SELECT record.weight, profiles.weight AS pounds, count(*) AS row_count FROM profiles GROUP BY ALL
