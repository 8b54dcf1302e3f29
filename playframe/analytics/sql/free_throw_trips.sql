-- uses: play_events
WITH throws AS (
    SELECT game_id, seq, points, a AS player_id,
           TRY_CAST(regexp_extract(sub_type, '(\d) of (\d)', 1) AS BIGINT) AS attempt,
           TRY_CAST(regexp_extract(sub_type, '(\d) of (\d)', 2) AS BIGINT) AS awarded,
           (player_id = lag(player_id) OVER game AND awarded = lag(awarded) OVER game
            AND attempt = lag(attempt) OVER game + 1) IS NOT TRUE AS opens
    FROM play_events WHERE action_type = 'Free Throw' WINDOW game AS (PARTITION BY game_id ORDER BY seq)
)
SELECT game_id, min(seq) AS start_seq, player_id, awarded, count(*) AS attempts, count(*) FILTER (points > 0) AS makes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY game_id ORDER BY seq) AS trip FROM throws)
GROUP BY game_id, trip, player_id, awarded
