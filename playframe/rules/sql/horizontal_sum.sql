-- uses: score_forward_fill
SELECT raw.score_home, raw.score_away, coalesce(given.score_home, 0) + coalesce(given.score_away, 0) AS total,
       count(*) AS row_count
FROM play_actions AS raw JOIN score_forward_fill AS given USING (game_id, seq)
GROUP BY ALL
