-- Idle pings per cell and minute.
SELECT CASE WHEN isfinite(details.location.x) THEN floor(details.location.x / 2000) END AS grid_x,
       CASE WHEN isfinite(details.location.y) THEN floor(details.location.y / 2000) END AS grid_y,
       epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
       count(*) AS taxi_count
FROM taxi_pings
WHERE details.state = 'idle' AND "timestamp" IS NOT NULL AND isfinite("timestamp")
GROUP BY ALL
