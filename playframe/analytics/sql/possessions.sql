-- uses: timeline
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY min(seq))::INT AS possession_no, team_id, period,
       min(seq) AS start_seq, max(seq) AS end_seq, sum(points)::BIGINT AS points,
       count(*) FILTER (type = 'Shot') AS shots, last(type ORDER BY seq) AS last_type
FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY seq)
            - row_number() OVER (PARTITION BY game_id, team_id, period ORDER BY seq) AS island
    FROM timeline
    WHERE team_id IS NOT NULL AND period IS NOT NULL
      AND (action_type IN ('Made Shot', 'Missed Shot', 'Rebound', 'Turnover')
           OR (action_type = 'Free Throw' AND regexp_matches(sub_type, '\d of \d')))
)
GROUP BY game_id, team_id, period, island
