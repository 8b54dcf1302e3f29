-- uses: keyed_calls, answers
SELECT request_id, endpoint, request_key, fetched_at, sha256(body) AS body_sha256
FROM keyed_calls JOIN answers USING (endpoint, request_key)
