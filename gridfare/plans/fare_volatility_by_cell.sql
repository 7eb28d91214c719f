-- Per map cell and hour: priced minutes, compared pairs, fare changes and their size.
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
), hist AS (
  SELECT *, lag(fare) OVER (PARTITION BY grid_x, grid_y ORDER BY window_start) AS prev_fare FROM surge
)
SELECT grid_x, grid_y, date_trunc('hour', window_start) AS hour_start, count(*) AS priced_minutes,
       count(*) FILTER (WHERE fare IS NOT NULL AND prev_fare IS NOT NULL) AS compared,
       count(*) FILTER (WHERE fare IS NOT NULL AND prev_fare IS NOT NULL AND fare <> prev_fare) AS changes,
       avg(abs(fare - prev_fare)) AS mean_abs_change, max(abs(fare - prev_fare)) AS max_abs_change
FROM hist
WHERE grid_x >= 0 AND grid_x < 4 AND grid_y >= 0 AND grid_y < 4
GROUP BY ALL
