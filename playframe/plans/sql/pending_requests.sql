-- uses: request_plan, fetches
SELECT endpoint, request_key, count(fetched_at) AS failed_fetches, max(fetched_at) AS last_failed_at
FROM request_plan LEFT JOIN fetches USING (endpoint, request_key)
GROUP BY endpoint, request_key
HAVING count(document) = 0
