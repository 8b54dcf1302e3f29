-- uses: play_events
SELECT a AS player_id, count(DISTINCT game_id) AS games, sum(points)::BIGINT AS points,
       count(*) FILTER (type = 'Shot') AS fga, count(*) FILTER (type = 'Shot' AND points > 0) AS fgm,
       count(*) FILTER (type = 'Free Throw') AS fta, count(*) FILTER (type = 'Free Throw' AND points > 0) AS ftm
FROM play_events
WHERE action_type IN ('Made Shot', 'Missed Shot', 'Free Throw') AND a IS NOT NULL
  AND period >= 4 AND mins_remaining <= 5 AND abs(home_before - away_before) <= 5
GROUP BY a
