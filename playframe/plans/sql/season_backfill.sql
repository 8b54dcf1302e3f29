-- uses: games_clean, plays_clean
WITH published AS (
    SELECT DISTINCT * FROM games_clean WHERE season BETWEEN 1983 AND 2025
), filed AS (
    SELECT game_id, points, (SELECT max(season) FROM published WHERE game_id = plays_clean.game_id) AS season
    FROM plays_clean
)
SELECT season, game_rows, count(DISTINCT game_id) AS games_with_plays, count(game_id) AS plays,
       coalesce(sum(points), 0)::BIGINT AS points
FROM (SELECT season, count(*) AS game_rows FROM published GROUP BY season) LEFT JOIN filed USING (season)
GROUP BY season, game_rows
