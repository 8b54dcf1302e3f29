WITH records AS (
    SELECT DISTINCT person_id AS player_id, fetched_at, weight, position, to_year,
           to_json(row(*COLUMNS(* EXCLUDE (fetched_at))))::VARCHAR AS profile
    FROM player_records
), compared AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY player_id ORDER BY fetched_at) AS changed
    FROM records
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY player_id ORDER BY fetched_at)::INT AS version FROM compared
)
SELECT player_id, version, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY player_id ORDER BY version) AS valid_to,
       count(*) AS fetches, weight, position, to_year
FROM numbered
GROUP BY player_id, version, weight, position, to_year
