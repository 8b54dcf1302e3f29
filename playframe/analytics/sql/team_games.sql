-- Each settled game with two different sides, once per side.
-- uses: settled_games
SELECT *, team = winner AS won, team = home AS at_home
FROM (SELECT *, unnest([home, away]) AS team FROM settled_games WHERE home <> away)
