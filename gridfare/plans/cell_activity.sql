-- Idle and busy pings, requests and completed rides per placed cell and minute.
WITH ev AS (
  SELECT floor(details.location.x / 2000) AS grid_x, floor(details.location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
         (details.state = 'idle')::INT AS idle, (details.state = 'busy')::INT AS busy, 0 AS req, 0 AS done
  FROM taxi_pings
  WHERE isfinite("timestamp") AND isfinite(details.location.x) AND isfinite(details.location.y)
    AND details.state IN ('idle', 'busy')
  UNION ALL
  SELECT floor(details.pickup_location.x / 2000), floor(details.pickup_location.y / 2000),
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000), 0, 0, 1, 0
  FROM ride_requests
  WHERE isfinite("timestamp") AND isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
  UNION ALL
  SELECT floor(details.pickup_location.x / 2000), floor(details.pickup_location.y / 2000),
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000), 0, 0, 0, 1
  FROM ride_done
  WHERE details.status = 'completed' AND isfinite("timestamp")
    AND isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
)
SELECT grid_x, grid_y, window_start, sum(idle)::BIGINT AS idle_pings, sum(busy)::BIGINT AS busy_pings,
       sum(req)::BIGINT AS requests, sum(done)::BIGINT AS completed
FROM ev GROUP BY ALL
