-- uses: shot_location
SELECT x_legacy, y_legacy, atan(location[1] / location[2]) AS angle, row_count FROM shot_location
