-- uses: profiles
SELECT record.from_year, record.to_year, years_active, count(*) AS row_count FROM profiles GROUP BY ALL
