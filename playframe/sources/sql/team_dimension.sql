SELECT id AS team_id, abbreviation, full_name, count(DISTINCT game_id) AS logged_games,
       coalesce(list(DISTINCT code ORDER BY code) FILTER (code NOT IN ('', abbreviation)), []) AS other_codes
FROM team_list LEFT JOIN (SELECT *, string_split(matchup, ' ')[1] AS code FROM game_log) AS log ON log.team_id = id
GROUP BY id, abbreviation, full_name
