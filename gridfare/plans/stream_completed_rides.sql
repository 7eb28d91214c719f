-- Per cell and closed minute, counts of on-time rows of ride_done (10-second watermark, arrival order).
WITH seen AS (
  SELECT *, max(CASE WHEN isfinite("timestamp") THEN "timestamp" END) OVER (
           ORDER BY ingest_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ((floor("timestamp" * 1000)::BIGINT // 60000) * 60000 + 60000) / 1000.0 AS minute_end
  FROM ride_done WHERE isfinite("timestamp")
), w AS (SELECT max("timestamp") - 10 AS w FROM ride_done WHERE isfinite("timestamp"))
SELECT CASE WHEN isfinite(details.pickup_location.x) THEN floor(details.pickup_location.x / 2000) END AS grid_x,
       CASE WHEN isfinite(details.pickup_location.y) THEN floor(details.pickup_location.y / 2000) END AS grid_y,
       epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
       count(*) AS completed_rides_count
FROM seen, w
WHERE details.status = 'completed' AND NOT coalesce(minute_end <= m - 10, false) AND minute_end <= w.w
GROUP BY ALL
