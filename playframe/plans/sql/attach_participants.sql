-- uses: play_events
SELECT game_id, seq, action_number, CASE WHEN candidates > 0 THEN [a, b, c] END AS players, candidates
FROM play_events
