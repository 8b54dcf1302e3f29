-- uses: shots
SELECT season,
       CASE WHEN x_legacy IS NULL OR y_legacy IS NULL OR shot_value IS NULL THEN 'unknown'
            WHEN shot_value = 3 AND y_legacy <= 87 THEN 'corner_three'
            WHEN shot_value = 3 THEN 'other_three'
            WHEN x_legacy ^ 2 + y_legacy ^ 2 <= 1600 THEN 'rim'
            WHEN x_legacy ^ 2 + y_legacy ^ 2 <= 19600 THEN 'short'
            ELSE 'long_two' END AS zone,
       count(*) AS attempts, count(*) FILTER (made) AS makes,
       count(*) / sum(count(*)) OVER (PARTITION BY season) AS share, avg(points) AS points_per_shot
FROM shots
WHERE season IS NOT NULL
GROUP BY season, zone
