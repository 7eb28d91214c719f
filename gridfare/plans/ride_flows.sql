-- Orders, completed rides and mean minutes to finish per pickup cell, dropoff cell and hour of request.
WITH first_request AS (
  SELECT details.order_id AS order_id, * EXCLUDE (details), details.pickup_location AS p, details.dropoff_location AS d
  FROM ride_requests WHERE details.order_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY details.order_id ORDER BY "timestamp", msg_id) = 1
), first_report AS (
  SELECT details.order_id AS order_id, details.status = 'completed' AS completed, "timestamp" AS done_at
  FROM ride_done WHERE details.order_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY details.order_id ORDER BY "timestamp", msg_id) = 1
)
SELECT floor(p.x / 2000) AS from_x, floor(p.y / 2000) AS from_y, floor(d.x / 2000) AS to_x, floor(d.y / 2000) AS to_y,
       epoch_ms((floor("timestamp" * 1000)::BIGINT // 3600000) * 3600000) AS hour_start,
       count(*) AS n_orders, count(*) FILTER (WHERE completed) AS n_completed,
       avg((done_at - "timestamp") / 60) FILTER (WHERE completed) AS avg_minutes
FROM first_request LEFT JOIN first_report USING (order_id)
WHERE isfinite(p.x) AND isfinite(p.y) AND isfinite(d.x) AND isfinite(d.y)
GROUP BY ALL
