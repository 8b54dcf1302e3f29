-- uses: player_plus_minus, timeline, game_calendar
WITH scores AS (
    SELECT game_id, team_id AS scorer, sum(points) AS scored FROM timeline WHERE team_id IS NOT NULL GROUP BY ALL
)
SELECT season, player_id, team_id, count(*) AS games, sum(minutes) AS minutes, sum(plus_minus)::BIGINT AS margin_on,
       sum(margin - plus_minus)::BIGINT AS margin_off
FROM player_plus_minus AS own JOIN game_calendar USING (game_id), LATERAL (
    SELECT coalesce(sum(if(scorer = own.team_id, scored, -scored)), 0) AS margin
    FROM scores WHERE scores.game_id = own.game_id
)
WHERE season IS NOT NULL
GROUP BY season, player_id, team_id
