-- uses: play_events
SELECT game_id, seq, team_id, a AS player_id, previous_type,
       CASE WHEN same_team IS NULL THEN NULL
            WHEN previous_type IN ('Shot', 'Free Throw') THEN if(same_team, 'offensive', 'defensive')
            WHEN previous_type = 'Block' THEN if(same_team, 'defensive', 'offensive') END AS kind
FROM (
    SELECT *, lag(type) OVER game AS previous_type, team_id = lag(team_id) OVER game AS same_team
    FROM play_events WINDOW game AS (PARTITION BY game_id ORDER BY seq)
)
WHERE type = 'Rebound'
