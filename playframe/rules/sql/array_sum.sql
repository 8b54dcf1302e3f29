-- uses: shot_location
SELECT x_legacy, y_legacy, coalesce(list_sum([feet * feet FOR feet IN location]), 0) AS squared_distance, row_count
FROM shot_location
