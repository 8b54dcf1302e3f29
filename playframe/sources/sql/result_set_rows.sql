-- One row per entry of a result set, with its cells by name as text and as integers.
-- uses: result_sets
SELECT endpoint, request_key, fetched_at, is_answer, headers, seq, entry,
       entry ->> '$[*]' AS cells,
       map_from_entries([(name, cells[list_position(names, name)]) FOR name IN list_distinct(names)]) AS texts,
       map(map_keys(texts),
           [TRY_CAST(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) FOR cell IN map_values(texts)]) AS integers
FROM (
    SELECT * EXCLUDE (entries), (generate_subscripts(entries, 1) - 1)::INT AS seq, unnest(entries) AS entry
    FROM result_sets
)
