-- uses: all_player_records as player_records, profiles
SELECT * EXCLUDE (record), record.fetched_at,
       CASE WHEN record.request_key IS NULL THEN 'kept'
            WHEN bool_or(record.request_key IS NULL) OVER (PARTITION BY player_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM profiles
QUALIFY row_number() OVER (
    PARTITION BY player_id ORDER BY record.fetched_at DESC, record.request_key NULLS FIRST, record.seq
) = 1
