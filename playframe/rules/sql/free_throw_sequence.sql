SELECT sub_type, TRY_CAST(regexp_extract(sub_type, '(\d) of (\d)', 1) AS BIGINT) AS attempt,
       TRY_CAST(regexp_extract(sub_type, '(\d) of (\d)', 2) AS BIGINT) AS awarded, count(*) AS row_count
FROM play_actions
GROUP BY ALL
