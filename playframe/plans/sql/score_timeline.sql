-- uses: timeline
SELECT game_id, seq, home, away, home_change, away_change, points FROM timeline
