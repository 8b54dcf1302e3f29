-- uses: array_sum
SELECT x_legacy, y_legacy, sqrt(squared_distance) AS distance, row_count FROM array_sum
