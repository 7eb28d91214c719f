-- Serving table after all blocks: only each block's 17 newest rows are kept, then latest per cell.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id
                                 ORDER BY window_start DESC, grid_x, grid_y, msg_id) AS rn
    FROM fare_updates
  ) WHERE rn <= 17
)
SELECT grid_x, grid_y, window_start, taxis, orders, coalesce(fare, 0) AS fare
FROM kept
QUALIFY row_number() OVER (PARTITION BY grid_x, grid_y ORDER BY window_start DESC, msg_id DESC) = 1
