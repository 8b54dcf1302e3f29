-- uses: games_build, answers, raw_plays_v2, raw_plays_v3, raw_players
WITH chosen_games AS (
    SELECT DISTINCT game_id AS id, 'EndPeriod=0&GameID=' || game_id || '&StartPeriod=0' AS request_key
    FROM games_build WHERE season >= 1996 AND game_id IS NOT NULL
), chosen_players AS (
    SELECT DISTINCT player_id::VARCHAR AS id, 'PlayerID=' || player_id AS request_key
    FROM (
        SELECT unnest([player1_id, player2_id, player3_id]) AS player_id
        FROM raw_plays_v2 SEMI JOIN chosen_games USING (request_key)
    )
    WHERE player_id <> 0
), requests AS (
    SELECT 'raw_plays_v2' AS dataset, 'playbyplayv2' AS endpoint, * FROM chosen_games
    UNION ALL SELECT 'raw_plays_v3', 'playbyplayv3', * FROM chosen_games
    UNION ALL SELECT unnest(['raw_players', 'players']), 'commonplayerinfo', * FROM chosen_players
), decoded AS (
    SELECT 'playbyplayv2' AS endpoint, request_key, seq FROM raw_plays_v2
    UNION ALL SELECT 'playbyplayv3', request_key, seq FROM raw_plays_v3
    UNION ALL SELECT 'commonplayerinfo', request_key, seq FROM raw_players
)
SELECT dataset, id, count(seq) AS row_count, fetched_at
FROM requests LEFT JOIN answers USING (endpoint, request_key) LEFT JOIN decoded USING (endpoint, request_key)
GROUP BY dataset, id, fetched_at
