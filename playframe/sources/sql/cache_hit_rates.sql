-- uses: keyed_calls, fetches
SELECT requested_at::DATE AS day, endpoint, count(*) AS calls, count(*) FILTER (hit) AS hits,
       count(DISTINCT request_key) FILTER (NOT hit) AS missed_keys, hits / calls AS hit_rate
FROM (
    SELECT *, EXISTS (
        FROM fetches AS f
        WHERE f.endpoint = c.endpoint AND f.request_key = c.request_key
          AND f.document IS NOT NULL AND f.fetched_at <= c.requested_at
    ) AS hit
    FROM keyed_calls AS c
)
GROUP BY day, endpoint
