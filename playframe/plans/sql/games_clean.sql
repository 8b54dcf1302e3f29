-- uses: home_records
SELECT * EXCLUDE (fetched_at) FROM home_records
