-- uses: raw_games, stored_actions, stored_participants, raw_players, answers
WITH exported(endpoint, request_key) AS (
    SELECT 'leaguegamefinder', request_key FROM raw_games WHERE game_id IS NOT NULL
    UNION ALL
    SELECT 'playbyplayv3', request_key FROM stored_actions
    UNION ALL
    SELECT 'playbyplayv2', request_key FROM stored_participants
    UNION ALL
    SELECT 'commonplayerinfo', request_key FROM raw_players WHERE person_id IS NOT NULL
)
SELECT table_name, count(request_key) AS row_count, max(fetched_at) AS last_fetched_at
FROM (VALUES
    ('game_log', 'leaguegamefinder'), ('play_actions', 'playbyplayv3'),
    ('play_participants', 'playbyplayv2'), ('player_records', 'commonplayerinfo')
) AS feeds(table_name, endpoint)
LEFT JOIN exported USING (endpoint) LEFT JOIN answers USING (endpoint, request_key)
GROUP BY table_name
