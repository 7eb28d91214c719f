-- Rows whose minute ended at or before (greatest earlier event time - 10 s), in arrival order.
WITH ev AS (
  SELECT 'taxi_pings' AS source, msg_id, ingest_ts, "timestamp" FROM taxi_pings
  UNION ALL SELECT 'ride_requests', msg_id, ingest_ts, "timestamp" FROM ride_requests
  UNION ALL SELECT 'ride_done', msg_id, ingest_ts, "timestamp" FROM ride_done
), seen AS (
  SELECT *, max(CASE WHEN isfinite("timestamp") THEN "timestamp" END) OVER (
           PARTITION BY source ORDER BY ingest_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM ev
)
SELECT source, msg_id, epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
       m - "timestamp" AS behind_seconds
FROM seen
WHERE isfinite("timestamp")
  AND ((floor("timestamp" * 1000)::BIGINT // 60000) * 60000 + 60000) / 1000.0 <= m - 10
