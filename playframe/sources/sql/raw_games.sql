-- uses: listed_games, season_requests
SELECT request_key, seq, season_id, game_id, team_id, game_date, matchup, wl, pts
FROM listed_games
WHERE is_answer AND list_has_any(string_split(request_key, '&'), (SELECT list(request_key) FROM season_requests))
