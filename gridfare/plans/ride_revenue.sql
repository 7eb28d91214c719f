-- Completed rides and the fares quoted for them, per pickup cell and hour of finishing.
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
), first_request AS (
  SELECT details.order_id AS order_id, * EXCLUDE (details), details.pickup_location AS p, details.dropoff_location AS d
  FROM ride_requests WHERE details.order_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY details.order_id ORDER BY "timestamp", msg_id) = 1
), first_report AS (
  SELECT details.order_id AS order_id, details.status = 'completed' AS completed, "timestamp" AS done_at
  FROM ride_done WHERE details.order_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY details.order_id ORDER BY "timestamp", msg_id) = 1
)
SELECT r.grid_x, r.grid_y, epoch_ms((floor(done_at * 1000)::BIGINT // 3600000) * 3600000) AS hour_start,
       count(*) AS n_rides, count(*) FILTER (WHERE coalesce(quote.fare, 0) = 0) AS n_unpriced,
       sum(coalesce(quote.fare, 0))::BIGINT AS revenue
FROM first_request o JOIN first_report USING (order_id) JOIN requests r ON r.msg_id = o.msg_id
LEFT JOIN shown ON shown.msg_id = o.msg_id
WHERE completed AND r.grid_x IS NOT NULL AND r.grid_y IS NOT NULL
GROUP BY ALL
