-- One flat row per ping with cell, event time and minute.
SELECT msg_id, details.id AS taxi_id, details.state AS state,
       details.location.x AS x, details.location.y AS y,
       CASE WHEN isfinite(details.location.x) THEN floor(details.location.x / 2000) END AS grid_x,
       CASE WHEN isfinite(details.location.y) THEN floor(details.location.y / 2000) END AS grid_y,
       CASE WHEN isfinite("timestamp") THEN epoch_ms(floor("timestamp" * 1000)::BIGINT) END AS event_time,
       CASE WHEN isfinite("timestamp")
            THEN epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) END AS window_start
FROM taxi_pings
