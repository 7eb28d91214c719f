-- Both fare rules side by side for every placed cell-minute that either one prices.
WITH supply AS (
  SELECT floor(details.location.x / 2000) AS grid_x, floor(details.location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start, count(*) AS taxis
  FROM taxi_pings
  WHERE details.state = 'idle' AND isfinite("timestamp")
    AND isfinite(details.location.x) AND isfinite(details.location.y)
  GROUP BY ALL
), demand AS (
  SELECT floor(details.pickup_location.x / 2000) AS grid_x, floor(details.pickup_location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start, count(*) AS orders
  FROM ride_requests
  WHERE isfinite("timestamp") AND isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
  GROUP BY ALL
), done AS (
  SELECT floor(details.pickup_location.x / 2000) AS grid_x, floor(details.pickup_location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start, count(*) AS completed
  FROM ride_done
  WHERE details.status = 'completed' AND isfinite("timestamp")
    AND isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
  GROUP BY ALL
), surge AS (
  SELECT grid_x, grid_y, window_start, (8000 * orders) // nullif(taxis, 1) AS fare
  FROM supply JOIN demand USING (grid_x, grid_y, window_start)
), completion AS (
  SELECT c.grid_x, c.grid_y, c.window_start,
         10 + (coalesce(d.orders, 0) // c.completed) * 50 AS fare
  FROM done c LEFT JOIN demand d USING (grid_x, grid_y, window_start)
)
SELECT coalesce(s.grid_x, c.grid_x) AS grid_x, coalesce(s.grid_y, c.grid_y) AS grid_y,
       coalesce(s.window_start, c.window_start) AS window_start,
       s.grid_x IS NOT NULL AS in_surge, c.grid_x IS NOT NULL AS in_completion,
       s.fare AS surge_fare, c.fare AS completion_fare
FROM surge s FULL OUTER JOIN completion c
  ON s.grid_x = c.grid_x AND s.grid_y = c.grid_y AND s.window_start = c.window_start
