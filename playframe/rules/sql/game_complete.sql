SELECT season_id, game_id, team_id, game_date, matchup, wl, pts, fetched_at FROM game_log WHERE wl IN ('W', 'L')
