-- uses: play_events
SELECT type, count(*) AS plays, count(a) AS with_player1, count(b) AS with_player2, count(c) AS with_player3
FROM play_events
GROUP BY type
