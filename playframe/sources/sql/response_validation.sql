-- uses: fetches
SELECT endpoint, request_key, fetched_at,
       CASE WHEN json_valid(body) IS NOT TRUE THEN 'not_json'
            WHEN document IS NULL THEN 'json_null'
            WHEN row_count IS NULL THEN 'no_envelope'
            WHEN row_count = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       row_count
FROM (
    SELECT *, if(endpoint = 'playbyplayv3', '$.game.actions', '$.resultSets[0].rowSet') AS path,
           CASE WHEN json_type(document, path) = 'ARRAY'
                 AND (endpoint = 'playbyplayv3' OR json_type(document, '$.resultSets[0].headers') = 'ARRAY')
                THEN json_array_length(document, path)::BIGINT END AS row_count
    FROM fetches
)
