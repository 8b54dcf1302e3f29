SELECT nba_flag, nba_flag = 'Y' AS is_nba, count(*) AS row_count FROM player_records GROUP BY ALL
