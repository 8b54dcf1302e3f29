-- The timeline with a, b and c, the players of the first participant row that has the action's number.
-- uses: timeline
SELECT timeline.*, a, b, c, coalesce(candidates, 0) AS candidates
FROM timeline LEFT JOIN (
    SELECT game_id, eventnum AS action_number,
           nullif(player1_id, 0) AS a, nullif(player2_id, 0) AS b, nullif(player3_id, 0) AS c,
           count(*) OVER number AS candidates
    FROM (SELECT DISTINCT * FROM play_participants)
    WINDOW number AS (PARTITION BY game_id, eventnum)
    QUALIFY seq = min(seq) OVER number
) USING (game_id, action_number)
