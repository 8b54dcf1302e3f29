-- uses: timeline
WITH tokens AS (
    SELECT game_id, seq, type || if(points > 0, '+', '') AS token FROM timeline WHERE type IS NOT NULL
), triples AS (
    SELECT token AS first_token, lead(token) OVER game AS second_token, lead(token, 2) OVER game AS next_token
    FROM tokens WINDOW game AS (PARTITION BY game_id ORDER BY seq)
)
SELECT first_token, second_token, next_token, count(*) AS observations,
       (count(*) + 1) / (sum(count(*)) OVER (PARTITION BY first_token, second_token)
                         + (SELECT count(DISTINCT token) FROM tokens)) AS probability
FROM triples
WHERE next_token IS NOT NULL
GROUP BY first_token, second_token, next_token
