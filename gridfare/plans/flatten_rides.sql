-- Requests and finished rides in one flat shape with pickup cell and minute.
SELECT 'request' AS kind, msg_id, details.order_id AS order_id, details.client_id AS client_id,
       NULL::VARCHAR AS status, details.pickup_location.x AS pickup_x, details.pickup_location.y AS pickup_y,
       CASE WHEN isfinite(details.pickup_location.x) THEN floor(details.pickup_location.x / 2000) END AS grid_x,
       CASE WHEN isfinite(details.pickup_location.y) THEN floor(details.pickup_location.y / 2000) END AS grid_y,
       CASE WHEN isfinite("timestamp")
            THEN epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) END AS window_start
FROM ride_requests
UNION ALL
SELECT 'done', msg_id, details.order_id, details.client_id, details.status,
       details.pickup_location.x, details.pickup_location.y,
       CASE WHEN isfinite(details.pickup_location.x) THEN floor(details.pickup_location.x / 2000) END,
       CASE WHEN isfinite(details.pickup_location.y) THEN floor(details.pickup_location.y / 2000) END,
       CASE WHEN isfinite("timestamp") THEN epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) END
FROM ride_done
