-- Each ride request with the newest fare of its pickup cell that had arrived when the rider asked.
WITH requests AS (
  SELECT msg_id, details.order_id AS order_id, "timestamp" AS t,
         CASE WHEN isfinite(details.pickup_location.x) THEN floor(details.pickup_location.x / 2000) END AS grid_x,
         CASE WHEN isfinite(details.pickup_location.y) THEN floor(details.pickup_location.y / 2000) END AS grid_y
  FROM ride_requests
), shown AS (
  SELECT r.msg_id, arg_max({'fare': coalesce(f.fare, 0), 'fare_window': f.window_start}, (f.window_start, f.msg_id)) AS quote
  FROM requests r JOIN fare_updates f
    ON f.grid_x = r.grid_x AND f.grid_y = r.grid_y AND epoch_us(f.ingest_ts) / 1e6 <= r.t
  WHERE isfinite(r.t)
  GROUP BY r.msg_id
)
SELECT msg_id, order_id, grid_x, grid_y, quote.fare AS fare, quote.fare_window AS fare_window
FROM requests LEFT JOIN shown USING (msg_id)
