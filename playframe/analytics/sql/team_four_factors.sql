-- uses: team_box_scores, game_calendar
SELECT season, team_id, count(*) AS games,
       (sum(fgm) + sum(fg3m) / 2) / nullif(sum(fga), 0) AS effective_fg_pct,
       sum(turnovers) / nullif(sum(fga) + 0.44::DOUBLE * sum(fta) + sum(turnovers), 0) AS turnover_pct,
       sum(offensive_rebounds) / nullif(sum(offensive_rebounds + conceded), 0) AS offensive_rebound_pct,
       sum(ftm) / nullif(sum(fga), 0) AS free_throw_rate
FROM team_box_scores AS own JOIN game_calendar USING (game_id), LATERAL (
    SELECT coalesce(sum(other.defensive_rebounds), 0) AS conceded
    FROM team_box_scores AS other WHERE other.game_id = own.game_id AND other.team_id <> own.team_id
)
WHERE season IS NOT NULL
GROUP BY season, team_id
