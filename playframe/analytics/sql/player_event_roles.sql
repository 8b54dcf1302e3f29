-- uses: play_events
SELECT game_id, seq, role, [a, b, c][slot] AS player_id, period, points
FROM play_events JOIN (VALUES
    ('Shot', 1, 'shot_by'), ('Shot', 2, 'shot_assisted_by'),
    ('Block', 1, 'block_on'), ('Block', 3, 'block_by'),
    ('Free Throw', 1, 'free_throw_by'),
    ('Foul', 1, 'foul_by'), ('Foul', 2, 'foul_on'),
    ('Jump Ball', 1, 'jump_ball_player1'), ('Jump Ball', 2, 'jump_ball_player2'),
    ('Jump Ball', 3, 'jump_ball_recovered_by'),
    ('Rebound', 1, 'rebound_by'),
    ('Steal', 1, 'steal_stolen_from'), ('Steal', 2, 'steal_by'),
    ('Substitution', 1, 'substitution_out'), ('Substitution', 2, 'substitution_in'),
    ('Turnover', 1, 'turnover_by'), ('Turnover', 2, 'turnover_recovered_by')
) AS roles(type, slot, role) USING (type)
WHERE player_id IS NOT NULL
