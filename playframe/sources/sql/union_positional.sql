-- uses: result_sets, result_set_rows
SELECT request_key, seq, cells[list_position(common, 'PERSON_ID')] AS person_id,
       cells[list_position(common, 'FIRST_NAME')] AS first_name,
       cells[list_position(common, 'LAST_NAME')] AS last_name, headers = common AS same_header
FROM (
    SELECT *, (
        SELECT arg_min(headers, request_key) FROM result_sets
        WHERE endpoint = 'commonplayerinfo' AND is_answer AND has_rows
    ) AS common
    FROM result_set_rows WHERE endpoint = 'commonplayerinfo' AND is_answer
)
WHERE len(cells) = len(common)
