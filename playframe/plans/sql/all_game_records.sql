-- The archived game log and every stored season list.
-- uses: listed_games
SELECT * FROM main.game_log UNION ALL BY NAME SELECT * FROM listed_games
