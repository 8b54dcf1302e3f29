-- uses: games_clean
SELECT * FROM games_clean
WHERE home IN (SELECT abbreviation FROM team_list) AND away IN (SELECT abbreviation FROM team_list)
