-- Per cell the row with the greatest window_start, ties to the greatest msg_id; NULL fare as 0.
SELECT grid_x, grid_y, window_start, taxis, orders, coalesce(fare, 0) AS fare
FROM fare_updates
QUALIFY row_number() OVER (PARTITION BY grid_x, grid_y ORDER BY window_start DESC, msg_id DESC) = 1
