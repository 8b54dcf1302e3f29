-- uses: log_rows
SELECT season_id, game_id, team_id, game_date, matchup, wl, pts, fetched_at FROM log_rows WHERE separator = 'vs.'
