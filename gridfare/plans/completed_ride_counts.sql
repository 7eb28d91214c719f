-- Completed rides per pickup cell and minute of completion.
SELECT CASE WHEN isfinite(details.pickup_location.x) THEN floor(details.pickup_location.x / 2000) END AS grid_x,
       CASE WHEN isfinite(details.pickup_location.y) THEN floor(details.pickup_location.y / 2000) END AS grid_y,
       epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
       count(*) AS completed_rides_count
FROM ride_done
WHERE details.status = 'completed' AND "timestamp" IS NOT NULL AND isfinite("timestamp")
GROUP BY ALL
