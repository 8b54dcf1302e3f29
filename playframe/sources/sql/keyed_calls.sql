-- Each call with the request key of its parameters.
SELECT request_id, endpoint, requested_at,
       coalesce((
           SELECT string_agg(pair.name || '=' || pair.value, '&' ORDER BY pair.name, pair.value)
           FROM unnest(params) AS pairs(pair)
       ), '') AS request_key
FROM api_requests
