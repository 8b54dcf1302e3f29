SELECT column_name,
       CASE WHEN value IS NULL THEN 'missing'
            WHEN regexp_full_match(value, '[\t-\r\x{85}\p{Z}]*') THEN 'nulled'
            WHEN regexp_matches(value, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$') THEN 'changed'
            ELSE 'kept' END AS effect,
       count(*) AS row_count
FROM play_actions
UNPIVOT INCLUDE NULLS (value FOR column_name IN (clock, action_type, sub_type, description, score_home, score_away))
GROUP BY ALL
