-- uses: timeline, rebound_kinds
SELECT game_id, team_id, sum(points)::BIGINT AS points,
       count(*) FILTER (type = 'Shot') AS fga,
       count(*) FILTER (type = 'Shot' AND points > 0) AS fgm,
       count(*) FILTER (type = 'Shot' AND points > 0 AND shot_value = 3) AS fg3m,
       count(*) FILTER (type = 'Free Throw') AS fta,
       count(*) FILTER (type = 'Free Throw' AND points > 0) AS ftm,
       count(*) FILTER (kind = 'offensive') AS offensive_rebounds,
       count(*) FILTER (kind = 'defensive') AS defensive_rebounds,
       count(*) FILTER (type = 'Turnover') AS turnovers
FROM timeline LEFT JOIN rebound_kinds USING (game_id, seq, team_id)
WHERE team_id IS NOT NULL
GROUP BY game_id, team_id
