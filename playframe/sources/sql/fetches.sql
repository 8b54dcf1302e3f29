-- Each distinct response; document is its body if that is JSON other than null.
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) <> 'NULL' THEN body::JSON END END AS document
FROM (SELECT DISTINCT endpoint, request_key, fetched_at, body FROM responses)
