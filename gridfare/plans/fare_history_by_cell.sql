-- Each surge fare row with the cell's previous priced minute and fare.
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
), surge AS (
  SELECT grid_x, grid_y, window_start, (8000 * orders) // nullif(taxis, 1) AS fare
  FROM supply JOIN demand USING (grid_x, grid_y, window_start)
)
SELECT grid_x, grid_y, window_start, fare,
       lag(window_start) OVER (PARTITION BY grid_x, grid_y ORDER BY window_start) AS prev_window_start,
       lag(fare) OVER (PARTITION BY grid_x, grid_y ORDER BY window_start) AS prev_fare
FROM surge
