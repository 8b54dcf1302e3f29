-- uses: listed_games
SELECT 'archive' AS origin, game_id, season_id, team_id, game_date, matchup, wl, pts FROM game_log
UNION ALL BY NAME
SELECT 'store' AS origin, * EXCLUDE (request_key, seq, fetched_at, is_answer) FROM listed_games WHERE is_answer
