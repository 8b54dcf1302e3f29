WITH numbered AS (
    SELECT game_id, seq, action_number AS number, true AS is_action FROM play_actions
    UNION
    SELECT game_id, seq, eventnum, false FROM play_participants
), matched AS (
    SELECT *, count(number) FILTER (is_action) OVER same AS in_actions,
           count(number) FILTER (NOT is_action) OVER same AS in_participants
    FROM numbered WINDOW same AS (PARTITION BY game_id, number)
)
SELECT game_id, count(*) FILTER (is_action) AS actions, count(*) FILTER (NOT is_action) AS participant_rows,
       count(*) FILTER (is_action AND in_participants = 0) AS unmatched_actions,
       count(*) FILTER (NOT is_action AND in_actions = 0) AS unmatched_participant_rows,
       count(DISTINCT number) FILTER (in_participants > 1) AS repeated_numbers
FROM matched
GROUP BY game_id
