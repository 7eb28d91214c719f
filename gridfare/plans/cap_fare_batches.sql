-- Rows numbered 0 to 16 in each block, with their number.
SELECT msg_id, batch_id, row_num, grid_x, grid_y, window_start, taxis, orders, fare
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id
                               ORDER BY window_start DESC, grid_x, grid_y, msg_id) - 1 AS row_num
  FROM fare_updates
) WHERE row_num <= 16
