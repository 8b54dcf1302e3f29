-- uses: result_sets
WITH cells AS (
    SELECT endpoint, header, names[list_position(headers, header)] AS column_name, place IS NOT NULL AS is_cell,
           nullif(json_type(entries[place], '$[' || (list_position(headers, header) - 1) || ']'), 'NULL') AS kind
    FROM (
        SELECT *, unnest(if(len(entries) = 0, [NULL], range(1, len(entries) + 1))) AS place
        FROM (SELECT *, unnest(list_distinct(headers)) AS header FROM result_sets WHERE is_answer)
    )
)
SELECT endpoint, header, column_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (is_cell) AS cells, count(*) FILTER (is_cell AND kind IS NULL) AS null_cells
FROM cells
GROUP BY endpoint, header, column_name
