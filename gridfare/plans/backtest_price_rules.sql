-- Fares of three price rules per map cell, and how many minutes differ from the current rule.
WITH surge AS (
WITH supply AS (
  SELECT floor(details.location.x / 2000) AS grid_x, floor(details.location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
         count(*) AS taxis
  FROM taxi_pings
  WHERE details.state = 'idle' AND isfinite("timestamp")
    AND isfinite(details.location.x) AND isfinite(details.location.y)
  GROUP BY ALL
), demand AS (
  SELECT floor(details.pickup_location.x / 2000) AS grid_x, floor(details.pickup_location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
         count(*) AS orders
  FROM ride_requests
  WHERE isfinite("timestamp") AND isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
  GROUP BY ALL
)
SELECT s.grid_x, s.grid_y, s.window_start, s.taxis, d.orders,
       (8000 * nullif(d.orders, 0)) // nullif(s.taxis, 1) AS fare
FROM supply s JOIN demand d USING (grid_x, grid_y, window_start)
), tried AS (
  SELECT 'current' AS rule, *, fare AS tried FROM surge
  UNION ALL SELECT 'price_single', *, 8000 * orders // taxis FROM surge
  UNION ALL SELECT 'stepped', *, 10 + 50 * (orders // taxis) FROM surge
)
SELECT rule, grid_x, grid_y, count(*) AS n_minutes, count(tried) AS n_priced, avg(tried) AS avg_fare,
       max(tried) AS max_fare, count(*) FILTER (WHERE tried IS DISTINCT FROM fare) AS n_changed
FROM tried WHERE grid_x BETWEEN 0 AND 3 AND grid_y BETWEEN 0 AND 3
GROUP BY ALL
