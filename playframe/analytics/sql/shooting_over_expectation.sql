-- uses: shots
SELECT season, a AS player_id, count(*) AS shots, sum(made::INT * shot_value)::BIGINT AS points,
       sum(league_rate * shot_value) AS expected_points,
       100 * avg((made::INT - league_rate) * shot_value) AS added_per_100_shots
FROM (
    SELECT *, avg(made::INT) OVER (
        PARTITION BY season, shot_value, floor(sqrt(x_legacy ^ 2 + y_legacy ^ 2) / 20)
    ) AS league_rate
    FROM shots WHERE season + shot_value + x_legacy + y_legacy IS NOT NULL
)
WHERE a IS NOT NULL
GROUP BY season, a
