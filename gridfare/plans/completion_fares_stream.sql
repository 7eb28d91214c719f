-- Completion fares from on-time rows, for minutes closed on both inputs (10-second watermark).
WITH d AS (
  SELECT *, max(CASE WHEN isfinite("timestamp") THEN "timestamp" END) OVER (
           ORDER BY ingest_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ((floor("timestamp" * 1000)::BIGINT // 60000) * 60000 + 60000) / 1000.0 AS minute_end
  FROM ride_done WHERE isfinite("timestamp")
), r AS (
  SELECT *, max(CASE WHEN isfinite("timestamp") THEN "timestamp" END) OVER (
           ORDER BY ingest_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ((floor("timestamp" * 1000)::BIGINT // 60000) * 60000 + 60000) / 1000.0 AS minute_end
  FROM ride_requests WHERE isfinite("timestamp")
), w AS (
  SELECT least((SELECT max("timestamp") FROM ride_done WHERE isfinite("timestamp")),
               (SELECT max("timestamp") FROM ride_requests WHERE isfinite("timestamp"))) - 10 AS w
), done AS (
  SELECT CASE WHEN isfinite(details.pickup_location.x) THEN floor(details.pickup_location.x / 2000) END AS grid_x,
         CASE WHEN isfinite(details.pickup_location.y) THEN floor(details.pickup_location.y / 2000) END AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
         count(*) AS completed_rides_count
  FROM d, w
  WHERE details.status = 'completed' AND NOT coalesce(minute_end <= m - 10, false) AND minute_end <= w.w
  GROUP BY ALL
), demand AS (
  SELECT floor(details.pickup_location.x / 2000) AS grid_x, floor(details.pickup_location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start, count(*) AS orders
  FROM r, w
  WHERE isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
    AND NOT coalesce(minute_end <= m - 10, false) AND minute_end <= w.w
  GROUP BY ALL
)
SELECT c.grid_x, c.grid_y, c.window_start, c.completed_rides_count, coalesce(q.orders, 0) AS request_count,
       10 + (coalesce(q.orders, 0) // c.completed_rides_count) * 50 AS fare
FROM done c LEFT JOIN demand q
  ON c.grid_x = q.grid_x AND c.grid_y = q.grid_y AND c.window_start = q.window_start
