-- uses: timeline, log_rows
WITH feed AS (
    SELECT game_id, last(home ORDER BY seq) AS feed_home, last(away ORDER BY seq) AS feed_away
    FROM timeline GROUP BY game_id
), logged AS (
    SELECT game_id, last(pts ORDER BY fetched_at, pts) FILTER (separator = 'vs.') AS log_home,
           last(pts ORDER BY fetched_at, pts) FILTER (separator = '@') AS log_away
    FROM log_rows WHERE wl IN ('W', 'L') AND pts IS NOT NULL GROUP BY game_id
)
SELECT *, CASE WHEN feed_home + feed_away + log_home + log_away IS NULL THEN 'unknown'
               WHEN feed_home = log_home AND feed_away = log_away THEN 'match'
               ELSE 'differs' END AS status
FROM feed LEFT JOIN logged USING (game_id)
