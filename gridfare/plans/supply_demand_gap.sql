-- Placed cell-minutes with idle pings or requests: both counts, their difference, and whether both are present.
WITH supply AS (
  SELECT floor(details.location.x / 2000) AS grid_x, floor(details.location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start, count(*) AS idle_pings
  FROM taxi_pings
  WHERE details.state = 'idle' AND isfinite("timestamp")
    AND isfinite(details.location.x) AND isfinite(details.location.y)
  GROUP BY ALL
), demand AS (
  SELECT floor(details.pickup_location.x / 2000) AS grid_x, floor(details.pickup_location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start, count(*) AS requests
  FROM ride_requests
  WHERE isfinite("timestamp") AND isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
  GROUP BY ALL
)
SELECT grid_x, grid_y, window_start,
       coalesce(s.idle_pings, 0) AS idle_pings, coalesce(d.requests, 0) AS requests,
       coalesce(s.idle_pings, 0) - coalesce(d.requests, 0) AS gap,
       s.idle_pings IS NOT NULL AND d.requests IS NOT NULL AS in_surge
FROM supply s FULL OUTER JOIN demand d USING (grid_x, grid_y, window_start)
