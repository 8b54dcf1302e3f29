-- uses: raw_players as player_records, profiles
SELECT * EXCLUDE (record) FROM profiles WHERE record.request_key IN (SELECT 'PlayerID=' || id FROM player_list)
