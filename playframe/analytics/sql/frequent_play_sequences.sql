-- uses: timeline
SELECT pattern, count(*) AS occurrences
FROM (
    SELECT type || '>' || lead(type, 1) OVER game || '>' || lead(type, 2) OVER game || '>' || lead(type, 3) OVER game
               AS pattern
    FROM timeline WHERE type IS NOT NULL WINDOW game AS (PARTITION BY game_id ORDER BY seq)
)
WHERE pattern IS NOT NULL
GROUP BY pattern
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
