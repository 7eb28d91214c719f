-- Closest taxi whose last report, at most 60 s old, was idle and on the map when the rider asked.
WITH asked AS (
    SELECT msg_id, details.order_id AS order_id, timestamp AS t, details.pickup_location.x AS x, details.pickup_location.y AS y
    FROM ride_requests
    WHERE timestamp IS NOT NULL AND x >= 0 AND x < 8000 AND y >= 0 AND y < 8000
), reports AS (
    SELECT a.msg_id, a.x, a.y, p.details.id AS taxi_id, p.details.state AS state,
           p.details.location.x AS taxi_x, p.details.location.y AS taxi_y
    FROM asked a JOIN taxi_pings p ON p.timestamp <= a.t AND a.t - p.timestamp <= 60
    WHERE p.details.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.msg_id, p.details.id ORDER BY p.timestamp DESC, p.msg_id DESC) = 1
), offers AS (
    SELECT msg_id, taxi_id, sqrt((x - taxi_x) * (x - taxi_x) + (y - taxi_y) * (y - taxi_y)) AS distance
    FROM reports
    WHERE state = 'idle' AND taxi_x >= 0 AND taxi_x < 8000 AND taxi_y >= 0 AND taxi_y < 8000
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY distance, taxi_id) = 1
)
SELECT a.msg_id, a.order_id, o.taxi_id, o.distance FROM asked a LEFT JOIN offers o USING (msg_id)
