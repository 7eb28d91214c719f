-- Orders by the fare in force in their pickup cell when the rider asked, and how they ended.
WITH orders AS (
    SELECT details.order_id AS order_id, arg_min(struct_pack(t := timestamp, p := details.pickup_location), (timestamp, msg_id)) AS r
    FROM ride_requests WHERE timestamp IS NOT NULL AND details.order_id IS NOT NULL GROUP BY 1
), reports AS (
    SELECT details.order_id AS order_id, arg_min(struct_pack(s := details.status), (timestamp, msg_id)).s AS status
    FROM ride_done WHERE timestamp IS NOT NULL AND details.order_id IS NOT NULL GROUP BY 1
), quotes AS (
    SELECT o.order_id, arg_max(struct_pack(f := coalesce(f.fare, 0)), (f.window_start, f.msg_id)).f AS fare
    FROM orders o JOIN fare_updates f ON f.grid_x = floor(o.r.p.x / 2000) AND f.grid_y = floor(o.r.p.y / 2000)
        AND epoch_us(f.ingest_ts) / 1e6 <= o.r.t AND isfinite(o.r.t) AND isfinite(o.r.p.x) AND isfinite(o.r.p.y)
    GROUP BY 1
)
SELECT CASE WHEN fare <> 0 THEN fare // 1000 * 1000 END AS fare_from, count(*) AS n_orders,
       count(*) FILTER (status = 'completed') AS n_completed, count(*) FILTER (status = 'cancelled') AS n_cancelled,
       count(*) FILTER (reports.order_id IS NULL) AS n_open,
       n_completed / nullif(n_orders - n_open, 0) AS completed_share
FROM orders LEFT JOIN quotes USING (order_id) LEFT JOIN reports ON reports.order_id = orders.order_id
GROUP BY 1
