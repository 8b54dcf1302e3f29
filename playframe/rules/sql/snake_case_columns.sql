-- uses: result_sets
SELECT endpoint, header, column_name, count(*) AS row_count
FROM (SELECT endpoint, unnest(headers) AS header, unnest(names) AS column_name FROM result_sets)
GROUP BY ALL
