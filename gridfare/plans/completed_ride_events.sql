-- Finished rides whose status is exactly 'completed'.
SELECT msg_id, details.order_id AS order_id,
       CASE WHEN isfinite(details.pickup_location.x) THEN floor(details.pickup_location.x / 2000) END AS grid_x,
       CASE WHEN isfinite(details.pickup_location.y) THEN floor(details.pickup_location.y / 2000) END AS grid_y,
       CASE WHEN isfinite("timestamp")
            THEN epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) END AS window_start
FROM ride_done WHERE details.status = 'completed'
