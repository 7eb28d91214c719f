-- Per map cell and hour of each order's first request: orders, completed orders and their share.
WITH first_req AS (
  SELECT details.order_id AS order_id, details.pickup_location.x AS x, details.pickup_location.y AS y,
         "timestamp" AS t
  FROM ride_requests WHERE details.order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY details.order_id ORDER BY "timestamp" NULLS LAST, msg_id) = 1
), orders AS (
  SELECT order_id, floor(x / 2000) AS grid_x, floor(y / 2000) AS grid_y,
         epoch_ms((floor(t * 1000)::BIGINT // 3600000) * 3600000) AS hour_start
  FROM first_req
  WHERE isfinite(x) AND isfinite(y) AND isfinite(t) AND x >= 0 AND x < 8000 AND y >= 0 AND y < 8000
), outcome AS (
  SELECT details.order_id AS order_id, details.status AS status
  FROM ride_done WHERE details.order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY details.order_id ORDER BY "timestamp" NULLS LAST, msg_id) = 1
)
SELECT grid_x, grid_y, hour_start, count(*) AS orders,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'completed') / count(*) AS completion_rate
FROM orders LEFT JOIN outcome USING (order_id)
GROUP BY ALL
