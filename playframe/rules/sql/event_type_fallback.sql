-- uses: timeline
SELECT timeline.description, type, count(*) AS row_count
FROM play_actions JOIN timeline USING (game_id, seq)
WHERE timeline.action_type IS NULL
GROUP BY ALL
