-- Fare rows whose cell lies on the 4 x 4 map.
SELECT msg_id, grid_x, grid_y, window_start, taxis, orders, fare
FROM fare_updates
WHERE grid_x >= 0 AND grid_x < 4 AND grid_y >= 0 AND grid_y < 4
