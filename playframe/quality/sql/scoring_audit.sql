-- uses: timeline
SELECT game_id, seq, action_type, shot_value, points,
       CASE WHEN points < 0 THEN 'negative'
            WHEN action_type = 'Made Shot' AND points = 0 THEN 'made_without_points'
            WHEN action_type = 'Made Shot' THEN if(points <> shot_value, 'wrong_value', NULL)
            WHEN action_type = 'Free Throw' THEN if(points > 1, 'wrong_value', NULL)
            WHEN points > 0 THEN 'unexpected_points' END AS issue
FROM timeline
WHERE issue IS NOT NULL
