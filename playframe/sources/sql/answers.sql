-- The newest valid response of each request.
-- uses: fetches
SELECT * FROM fetches
WHERE document IS NOT NULL
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY endpoint, request_key)
