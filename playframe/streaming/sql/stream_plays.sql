-- uses: plays_build, answers
SELECT * FROM plays_build
WHERE 'EndPeriod=0&GameID=' || game_id || '&StartPeriod=0'
   IN (SELECT request_key FROM answers WHERE endpoint = 'playbyplayv2')
