-- uses: possessions, game_calendar
WITH sides AS (
    SELECT game_id, team_id, count(*) AS own, sum(points) AS scored, count(*) FILTER (last_type = 'Turnover') AS lost
    FROM possessions GROUP BY ALL
)
SELECT season, team_id, count(*) AS games, sum(own)::BIGINT AS possessions, sum(own) / count(*) AS pace,
       sum(lost) / sum(own) AS turnover_rate, 100 * sum(scored) / sum(own) AS offensive_rating,
       100 * sum(allowed) / sum(faced) AS defensive_rating
FROM sides JOIN game_calendar USING (game_id), LATERAL (
    SELECT sum(other.own) AS faced, sum(other.scored) AS allowed
    FROM sides AS other WHERE other.game_id = sides.game_id AND other.team_id <> sides.team_id
)
WHERE season IS NOT NULL
GROUP BY season, team_id
