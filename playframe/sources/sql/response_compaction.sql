-- uses: answers
SELECT endpoint, request_key, max(kept.fetched_at) AS kept_at, count(*) AS rows_before,
       count(*) - count(DISTINCT kept.fetched_at) AS rows_removed,
       (coalesce(sum(strlen(responses.body)), 0) - coalesce(max(strlen(kept.body)), 0))::BIGINT AS bytes_removed
FROM responses LEFT JOIN answers AS kept USING (endpoint, request_key)
GROUP BY endpoint, request_key
