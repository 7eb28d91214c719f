-- Each requested order with its first finishing report (smallest timestamp, then msg_id).
WITH req AS (
  SELECT details.order_id AS order_id, min("timestamp") AS requested_at
  FROM ride_requests WHERE details.order_id IS NOT NULL GROUP BY 1
), done AS (
  SELECT details.order_id AS order_id, details.status AS status, "timestamp" AS done_at
  FROM ride_done WHERE details.order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY details.order_id ORDER BY "timestamp" NULLS LAST, msg_id) = 1
)
SELECT r.order_id, r.requested_at, d.status, d.done_at, (d.done_at - r.requested_at) / 60 AS minutes_to_done
FROM req r LEFT JOIN done d USING (order_id)
