-- uses: timeline
SELECT game_id, min(seq) AS start_seq, max(seq) AS end_seq, team_id, sum(points)::BIGINT AS points,
       count(*) AS scoring_plays
FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY seq)
            - row_number() OVER (PARTITION BY game_id, team_id ORDER BY seq) AS island
    FROM timeline WHERE points > 0 AND team_id IS NOT NULL
)
GROUP BY game_id, team_id, island
HAVING sum(points) >= 8
