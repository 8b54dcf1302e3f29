-- uses: profiles
SELECT * EXCLUDE (record) FROM profiles
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY record.fetched_at DESC) = 1
