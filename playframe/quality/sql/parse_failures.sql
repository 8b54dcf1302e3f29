-- uses: log_rows, profiles
WITH scores AS (
    SELECT *, regexp_replace(raw_value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
    FROM (SELECT unnest(['score_home', 'score_away']) AS column_name, unnest([score_home, score_away]) AS raw_value
          FROM play_actions)
), failures(table_name, column_name, raw_value) AS (
    SELECT 'game_log', 'game_date', game_date FROM log_rows WHERE date IS NULL
    UNION ALL
    SELECT 'game_log', 'season_id', season_id FROM log_rows WHERE season IS NULL
    UNION ALL
    SELECT 'player_records', 'birthdate', record.birthdate FROM profiles WHERE birthday IS NULL
    UNION ALL
    SELECT 'play_actions', column_name, raw_value FROM scores
    WHERE trimmed <> '' AND TRY_CAST(regexp_extract(trimmed, '^[+-]?[0-9]+$') AS BIGINT) IS NULL
)
SELECT table_name, column_name, raw_value, count(*) AS row_count FROM failures WHERE raw_value IS NOT NULL GROUP BY ALL
