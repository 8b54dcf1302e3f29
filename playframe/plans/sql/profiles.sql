-- Every player record as a typed profile; record is the raw row.
SELECT person_id AS player_id, [first_name, last_name] AS name, school AS college,
       CASE WHEN regexp_full_match(birthdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND birthdate >= '0001'
            THEN try_strptime(birthdate, '%Y-%m-%dT%H:%M:%S')::DATE END AS birthday,
       country,
       TRY_CAST(regexp_extract(string_split(height, '-')[1], '^[+-]?[0-9]+$') AS BIGINT) * 12
           + TRY_CAST(regexp_extract(string_split(height, '-')[-1], '^[+-]?[0-9]+$') AS BIGINT) AS height,
       TRY_CAST(regexp_extract(weight, '^[+-]?[0-9]+$') AS BIGINT) AS weight,
       string_split(nullif(position, ''), '-') AS positions,
       CASE WHEN coalesce(from_year, to_year) IS NOT NULL THEN [from_year, to_year] END AS years_active,
       draft_year, draft_number AS draft_position, nba_flag = 'Y' AS is_nba, record
FROM player_records AS record
