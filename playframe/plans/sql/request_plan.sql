-- uses: season_requests, games_build
SELECT 'leaguegamefinder' AS endpoint, request_key, kind FROM season_requests
UNION
SELECT unnest(['playbyplayv2', 'playbyplayv3']), 'EndPeriod=0&GameID=' || game_id || '&StartPeriod=0', 'game'
FROM games_build WHERE season >= 1996 AND game_id IS NOT NULL
UNION
SELECT 'commonplayerinfo', 'PlayerID=' || id, 'player' FROM player_list
