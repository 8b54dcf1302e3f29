-- uses: plays_build, answers
WITH sources AS (
    SELECT request_key, max(fetched_at) FILTER (endpoint = 'playbyplayv3') AS actions_fetched_at,
           max(fetched_at) FILTER (endpoint = 'playbyplayv2') AS participants_fetched_at
    FROM answers GROUP BY request_key
)
SELECT game_id, count(*) AS plays, sum(points)::BIGINT AS points, count(shot_by) AS credited_shots,
       actions_fetched_at, participants_fetched_at
FROM plays_build JOIN sources ON request_key = 'EndPeriod=0&GameID=' || game_id || '&StartPeriod=0'
GROUP BY ALL
