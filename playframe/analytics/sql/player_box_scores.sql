-- uses: play_events
WITH credits AS (
    SELECT game_id, CASE type WHEN 'Steal' THEN b WHEN 'Block' THEN c ELSE a END AS player_id, type, points, shot_value
    FROM play_events WHERE type IN ('Shot', 'Free Throw', 'Rebound', 'Turnover', 'Foul', 'Steal', 'Block')
    UNION ALL
    SELECT game_id, b, 'Assist', points, shot_value FROM play_events WHERE type = 'Shot' AND points > 0
)
SELECT game_id, player_id,
       coalesce(sum(points) FILTER (type IN ('Shot', 'Free Throw') AND points > 0), 0)::BIGINT AS points,
       count(*) FILTER (type = 'Shot') AS fga,
       count(*) FILTER (type = 'Shot' AND points > 0) AS fgm,
       count(*) FILTER (type = 'Shot' AND shot_value = 3) AS fg3a,
       count(*) FILTER (type = 'Shot' AND shot_value = 3 AND points > 0) AS fg3m,
       count(*) FILTER (type = 'Free Throw') AS fta,
       count(*) FILTER (type = 'Free Throw' AND points > 0) AS ftm,
       count(*) FILTER (type = 'Rebound') AS rebounds,
       count(*) FILTER (type = 'Assist') AS assists,
       count(*) FILTER (type = 'Steal') AS steals,
       count(*) FILTER (type = 'Block') AS blocks,
       count(*) FILTER (type = 'Turnover') AS turnovers,
       count(*) FILTER (type = 'Foul') AS fouls
FROM credits
WHERE player_id IS NOT NULL
GROUP BY game_id, player_id
