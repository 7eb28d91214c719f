-- Position of each row in its block: newest window first, then cell and arrival, from 0.
SELECT msg_id, batch_id,
       row_number() OVER (PARTITION BY batch_id
                          ORDER BY window_start DESC, grid_x, grid_y, msg_id) - 1 AS row_num
FROM fare_updates
