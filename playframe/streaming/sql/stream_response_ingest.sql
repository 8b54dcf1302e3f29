-- uses: fetches
SELECT endpoint, request_key, max(fetched_at) AS fetched_at, arg_max(sha256(body), fetched_at) AS body_sha256,
       count(*) AS versions
FROM fetches
WHERE document IS NOT NULL
GROUP BY endpoint, request_key
