-- uses: fetches
SELECT endpoint, request_key, fetched_at, strlen(responses.body) AS body_bytes
FROM responses JOIN fetches USING (endpoint, request_key, fetched_at)
WHERE document IS NOT NULL
