-- uses: timeline
SELECT *, sum(home_points) OVER so_far::BIGINT AS home_total, sum(away_points) OVER so_far::BIGINT AS away_total
FROM (
    SELECT game_id, period, sum(coalesce(home_change, 0))::BIGINT AS home_points,
           sum(coalesce(away_change, 0))::BIGINT AS away_points
    FROM timeline WHERE period IS NOT NULL GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY game_id ORDER BY period)
