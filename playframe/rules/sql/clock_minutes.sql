-- uses: timeline
SELECT play_actions.clock, mins_remaining, count(*) AS row_count
FROM play_actions JOIN timeline USING (game_id, seq)
GROUP BY ALL
