-- uses: timeline
SELECT game_id, seq, home_change, away_change FROM timeline WHERE home_change <> 0 OR away_change <> 0
