-- Per cell and closed minute, counts of on-time rows of taxi_pings (10-second watermark, arrival order).
WITH seen AS (
  SELECT *, max(CASE WHEN isfinite("timestamp") THEN "timestamp" END) OVER (
           ORDER BY ingest_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ((floor("timestamp" * 1000)::BIGINT // 60000) * 60000 + 60000) / 1000.0 AS minute_end
  FROM taxi_pings WHERE isfinite("timestamp")
), w AS (SELECT max("timestamp") - 10 AS w FROM taxi_pings WHERE isfinite("timestamp"))
SELECT CASE WHEN isfinite(details.location.x) THEN floor(details.location.x / 2000) END AS grid_x,
       CASE WHEN isfinite(details.location.y) THEN floor(details.location.y / 2000) END AS grid_y,
       epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
       count(*) AS taxi_count
FROM seen, w
WHERE details.state = 'idle' AND NOT coalesce(minute_end <= m - 10, false) AND minute_end <= w.w
GROUP BY ALL
