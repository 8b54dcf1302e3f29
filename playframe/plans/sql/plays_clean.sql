-- uses: play_events
SELECT game_id, seq,
       game_id || '-' || repeat('0', 4 - length(action_number::VARCHAR)) || action_number AS action_id,
       team_id, period, mins_remaining, type, points, description,
       if(type = 'Block', c, NULL) AS block_by,
       if(type = 'Block', a, NULL) AS block_on,
       if(type = 'Free Throw', TRY_CAST(regexp_extract(sub_type, '(\d) of (\d)', 1) AS BIGINT), NULL)
           AS free_throw_attempt,
       if(type = 'Free Throw', TRY_CAST(regexp_extract(sub_type, '(\d) of (\d)', 2) AS BIGINT), NULL)
           AS free_throw_of,
       if(type = 'Free Throw', points > 0, NULL) AS free_throw_made,
       if(type = 'Foul', a, NULL) AS foul_by,
       if(type = 'Foul', b, NULL) AS foul_on,
       if(type = 'Jump Ball', a, NULL) AS jump_ball_player1,
       if(type = 'Jump Ball', b, NULL) AS jump_ball_player2,
       if(type = 'Jump Ball', c, NULL) AS jump_ball_recovered_by,
       if(type = 'Rebound', a, NULL) AS rebound_by,
       NULL::VARCHAR AS rebound_type,
       if(type = 'Shot', shot_value, NULL) AS shot_points,
       if(type = 'Shot', points > 0, NULL) AS shot_made,
       if(type = 'Shot', sub_type, NULL) AS shot_type,
       if(type = 'Shot', x_legacy / 10, NULL) AS shot_x,
       if(type = 'Shot', y_legacy / 10, NULL) AS shot_y,
       if(type = 'Shot', sqrt(coalesce(shot_x * shot_x, 0) + coalesce(shot_y * shot_y, 0)), NULL) AS shot_distance,
       atan(shot_x / shot_y) AS shot_angle,
       if(type = 'Shot', a, NULL) AS shot_by,
       if(type = 'Shot', b, NULL) AS shot_assisted_by,
       if(type = 'Steal', b, NULL) AS steal_by,
       if(type = 'Steal', a, NULL) AS steal_stolen_from,
       if(type = 'Substitution', b, NULL) AS substitution_in,
       if(type = 'Substitution', a, NULL) AS substitution_out,
       if(type = 'Turnover', a, NULL) AS turnover_by,
       if(type = 'Turnover', b, NULL) AS turnover_recovered_by,
       if(type = 'Turnover', sub_type, NULL) AS turnover_type
FROM play_events
