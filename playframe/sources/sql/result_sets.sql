-- The first result set of every valid fetch that has a list of headers, superseded fetches included.
-- uses: fetches
SELECT endpoint, request_key, fetched_at, is_answer,
       document ->> '$.resultSets[0].headers[*]' AS headers,
       [lower(replace(regexp_replace(regexp_replace(
            header, '([A-Z])([A-Z][a-z])', '\1_\2', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '-', '_'))
        FOR header IN headers] AS names,
       json_extract(document, '$.resultSets[0].rowSet[*]') AS entries,
       json_type(document, '$.resultSets[0].rowSet') = 'ARRAY' AS has_rows
FROM (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY endpoint, request_key) AS is_answer
    FROM fetches WHERE document IS NOT NULL
)
WHERE json_type(document, '$.resultSets[0].headers') = 'ARRAY'
