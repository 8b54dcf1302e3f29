-- uses: shots
SELECT b AS passer_id, a AS scorer_id, count(*) AS assists, sum(points)::BIGINT AS points,
       count(DISTINCT game_id) AS games, count(*) / sum(count(*)) OVER (PARTITION BY b) AS passer_share
FROM shots
WHERE made AND a <> b
GROUP BY a, b
