-- uses: fetches
SELECT endpoint, count(*) AS fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM fetches
GROUP BY endpoint
