-- uses: player_event_roles, timeline, appearances
WITH periods AS (
    SELECT game_id, period, min(seq) AS first_seq, max(seq) AS last_seq FROM timeline GROUP BY ALL
), substitutions AS (
    SELECT * FROM player_event_roles WHERE role IN ('substitution_in', 'substitution_out')
), openings AS (
    SELECT game_id, period, player_id, seq AS start_seq, seq + 1 AS ends_from
    FROM substitutions WHERE role = 'substitution_in'
    UNION ALL
    SELECT game_id, period, player_id, first_seq, first_seq
    FROM player_event_roles JOIN periods USING (game_id, period)
    GROUP BY game_id, period, player_id, first_seq
    HAVING min(seq) IS DISTINCT FROM min(seq) FILTER (role = 'substitution_in')
), spans AS (
    SELECT o.*, coalesce((
        SELECT min(seq) FROM substitutions AS s
        WHERE s.game_id = o.game_id AND s.period = o.period AND s.player_id = o.player_id AND s.seq >= o.ends_from
    ), last_seq) AS end_seq
    FROM openings AS o JOIN periods USING (game_id, period)
)
SELECT spans.game_id, player_id, start_seq, end_seq, spans.period,
       (SELECT min(team_id) FROM appearances WHERE game_id = spans.game_id AND player_id = spans.player_id) AS team_id,
       greatest(began.mins_remaining - ended.mins_remaining, 0) AS minutes
FROM spans
JOIN timeline AS began ON began.game_id = spans.game_id AND began.seq = start_seq
JOIN timeline AS ended ON ended.game_id = spans.game_id AND ended.seq = end_seq
