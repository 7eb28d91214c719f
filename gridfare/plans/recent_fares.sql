-- The 16 newest rows of the merged serving table.
WITH state AS (
  SELECT grid_x, grid_y, window_start, taxis, orders, coalesce(fare, 0) AS fare
  FROM fare_updates
  QUALIFY row_number() OVER (PARTITION BY grid_x, grid_y ORDER BY window_start DESC, msg_id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, grid_x, grid_y) AS INTEGER) AS position, *
FROM state
ORDER BY window_start DESC, grid_x, grid_y
LIMIT 16
