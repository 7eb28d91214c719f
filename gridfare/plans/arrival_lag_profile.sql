-- Per table and event minute: rows, largest arrival delay and rows more than 10 s late.
WITH d AS (
  SELECT 'taxi_pings' AS source, "timestamp", epoch_us(ingest_ts) / 1e6 - "timestamp" AS delay FROM taxi_pings
  UNION ALL SELECT 'ride_requests', "timestamp", epoch_us(ingest_ts) / 1e6 - "timestamp" FROM ride_requests
  UNION ALL SELECT 'ride_done', "timestamp", epoch_us(ingest_ts) / 1e6 - "timestamp" FROM ride_done
)
SELECT source, epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
       count(*) AS n_rows, max(delay) AS max_delay, count(*) FILTER (WHERE delay > 10) AS n_over_10s
FROM d WHERE isfinite("timestamp")
GROUP BY ALL
