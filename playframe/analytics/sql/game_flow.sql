-- uses: timeline
SELECT game_id, last(margin ORDER BY seq) AS final_margin,
       count(*) FILTER (sign(margin) * sign(last_lead) < 0) AS lead_changes,
       count(*) FILTER (margin = 0 AND previous <> 0) AS times_tied,
       greatest(max(margin), 0) AS largest_home_lead, greatest(max(-margin), 0) AS largest_away_lead,
       CASE sign(final_margin) WHEN 1 THEN largest_away_lead WHEN -1 THEN largest_home_lead END AS comeback
FROM (
    SELECT game_id, seq, home - away AS margin, lag(margin) OVER game AS previous,
           lag(nullif(margin, 0) IGNORE NULLS) OVER game AS last_lead
    FROM timeline WHERE margin IS NOT NULL WINDOW game AS (PARTITION BY game_id ORDER BY seq)
)
GROUP BY game_id
