-- Requests-over-completions fare per pickup cell and minute of completed rides.
WITH done AS (
  SELECT CASE WHEN isfinite(details.pickup_location.x) THEN floor(details.pickup_location.x / 2000) END AS grid_x,
         CASE WHEN isfinite(details.pickup_location.y) THEN floor(details.pickup_location.y / 2000) END AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
         count(*) AS completed_rides_count
  FROM ride_done
  WHERE details.status = 'completed' AND isfinite("timestamp")
  GROUP BY ALL
), demand AS (
  SELECT floor(details.pickup_location.x / 2000) AS grid_x, floor(details.pickup_location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
         count(*) AS orders
  FROM ride_requests
  WHERE isfinite("timestamp") AND isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
  GROUP BY ALL
)
SELECT c.grid_x, c.grid_y, c.window_start, c.completed_rides_count,
       coalesce(d.orders, 0) AS request_count,
       CASE WHEN c.completed_rides_count = 0 THEN 1000
            ELSE 10 + (coalesce(d.orders, 0) // c.completed_rides_count) * 50 END AS fare
FROM done c LEFT JOIN demand d
  ON c.grid_x = d.grid_x AND c.grid_y = d.grid_y AND c.window_start = d.window_start
