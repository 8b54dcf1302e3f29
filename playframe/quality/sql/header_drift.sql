-- uses: result_sets
WITH layouts AS (
    SELECT endpoint, array_to_string(headers, ',') AS layout, count(*) AS fetches,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(headers) AS own
    FROM result_sets GROUP BY ALL
), compared AS (
    SELECT *, row_number() OVER by_use = 1 AS is_usual, first_value(own) OVER by_use AS usual
    FROM layouts WINDOW by_use AS (PARTITION BY endpoint ORDER BY fetches DESC, layout)
)
SELECT * EXCLUDE (own, usual),
       list_sort([name FOR name IN list_distinct(own) IF NOT list_contains(usual, name)]) AS added,
       list_sort([name FOR name IN list_distinct(usual) IF NOT list_contains(own, name)]) AS missing
FROM compared
