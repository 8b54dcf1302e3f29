-- uses: fetches
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) - count(document) AS broken, broken / count(*) AS broken_share,
       sum(coalesce(strlen(body), 0))::BIGINT AS bytes
FROM fetches
GROUP BY endpoint, hour_start
