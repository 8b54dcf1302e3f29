-- uses: answers, response_validation, keyed_calls
SELECT endpoint, request_key, fetched_at, status AS reason, (
    SELECT count(*) FROM keyed_calls AS c
    WHERE c.endpoint = answers.endpoint AND c.request_key = answers.request_key AND requested_at >= fetched_at
) AS calls_served
FROM answers JOIN response_validation USING (endpoint, request_key, fetched_at)
WHERE status <> 'ok'
