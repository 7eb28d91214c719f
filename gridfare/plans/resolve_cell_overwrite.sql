-- Among the 16 newest raw rows, the oldest row of each map cell wins.
WITH newest AS (
  SELECT * FROM fare_updates ORDER BY window_start DESC, msg_id DESC LIMIT 16
)
SELECT grid_x, grid_y, msg_id, window_start, taxis, coalesce(fare, 0) AS fare
FROM newest
WHERE grid_x >= 0 AND grid_x < 4 AND grid_y >= 0 AND grid_y < 4
QUALIFY row_number() OVER (PARTITION BY grid_x, grid_y ORDER BY window_start, msg_id) = 1
