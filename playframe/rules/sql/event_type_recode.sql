-- uses: timeline
SELECT play_actions.action_type, if(timeline.action_type IS NULL, NULL, type) AS type, count(*) AS row_count
FROM play_actions JOIN timeline USING (game_id, seq)
GROUP BY ALL
