-- uses: timeline
SELECT game_id, count(*) AS actions, max(seq) AS last_seq, last(period ORDER BY seq) AS period,
       last(raw_clock ORDER BY seq) AS clock, last(home ORDER BY seq) AS home, last(away ORDER BY seq) AS away
FROM timeline JOIN (SELECT DISTINCT game_id, seq, clock AS raw_clock FROM play_actions) USING (game_id, seq)
GROUP BY game_id
