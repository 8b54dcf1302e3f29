-- uses: timeline
SELECT game_id, count(*) AS actions, count(*) - count(seconds) AS unreadable_clocks,
       count(period) FILTER (seconds > previous_seconds) AS clock_reversals,
       count(*) FILTER (action_number < previous_number) AS number_reversals
FROM (
    SELECT *, 60 * clock_minutes + clock_seconds AS seconds,
           lag(seconds IGNORE NULLS) OVER (PARTITION BY game_id, period ORDER BY seq) AS previous_seconds,
           lag(action_number IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY seq) AS previous_number
    FROM timeline
)
GROUP BY game_id
