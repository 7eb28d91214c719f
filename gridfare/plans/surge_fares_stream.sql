-- Surge fares from on-time rows, for minutes closed on both inputs (10-second watermark).
WITH p AS (
  SELECT *, max(CASE WHEN isfinite("timestamp") THEN "timestamp" END) OVER (
           ORDER BY ingest_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ((floor("timestamp" * 1000)::BIGINT // 60000) * 60000 + 60000) / 1000.0 AS minute_end
  FROM taxi_pings WHERE isfinite("timestamp")
), r AS (
  SELECT *, max(CASE WHEN isfinite("timestamp") THEN "timestamp" END) OVER (
           ORDER BY ingest_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ((floor("timestamp" * 1000)::BIGINT // 60000) * 60000 + 60000) / 1000.0 AS minute_end
  FROM ride_requests WHERE isfinite("timestamp")
), w AS (
  SELECT least((SELECT max("timestamp") FROM taxi_pings WHERE isfinite("timestamp")),
               (SELECT max("timestamp") FROM ride_requests WHERE isfinite("timestamp"))) - 10 AS w
), supply AS (
  SELECT floor(details.location.x / 2000) AS grid_x, floor(details.location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start, count(*) AS taxis
  FROM p, w
  WHERE details.state = 'idle' AND isfinite(details.location.x) AND isfinite(details.location.y)
    AND NOT coalesce(minute_end <= m - 10, false) AND minute_end <= w.w
  GROUP BY ALL
), demand AS (
  SELECT floor(details.pickup_location.x / 2000) AS grid_x, floor(details.pickup_location.y / 2000) AS grid_y,
         epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start, count(*) AS orders
  FROM r, w
  WHERE isfinite(details.pickup_location.x) AND isfinite(details.pickup_location.y)
    AND NOT coalesce(minute_end <= m - 10, false) AND minute_end <= w.w
  GROUP BY ALL
)
SELECT grid_x, grid_y, window_start, taxis, orders, (8000 * orders) // nullif(taxis, 1) AS fare
FROM supply JOIN demand USING (grid_x, grid_y, window_start)
