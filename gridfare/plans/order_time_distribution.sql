-- Requests per UTC hour of day, distinct orders, and share of all requests.
WITH r AS (
  SELECT CAST(((floor("timestamp" * 1000)::BIGINT % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour,
         details.order_id AS order_id
  FROM ride_requests WHERE isfinite("timestamp")
)
SELECT hour, count(*) AS n_requests, count(DISTINCT order_id) AS n_orders,
       count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY hour
