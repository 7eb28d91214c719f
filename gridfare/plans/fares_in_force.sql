-- At each arrival, a cell's row with the newest window is in force, ties to the later message.
WITH moments AS (
    SELECT DISTINCT grid_x, grid_y, ingest_ts FROM fare_updates
), served AS (
    SELECT m.grid_x, m.grid_y, m.ingest_ts, arg_max(f.msg_id, (f.window_start, f.msg_id)) AS msg_id
    FROM moments m JOIN fare_updates f ON f.grid_x = m.grid_x AND f.grid_y = m.grid_y AND f.ingest_ts <= m.ingest_ts
    GROUP BY ALL
), spans AS (
    SELECT grid_x, grid_y, msg_id, min(ingest_ts) AS valid_from FROM served GROUP BY ALL
)
SELECT DISTINCT s.msg_id, s.grid_x, s.grid_y, f.window_start, f.taxis, f.orders, coalesce(f.fare, 0) AS fare, s.valid_from,
       lead(s.valid_from) OVER (PARTITION BY s.grid_x, s.grid_y ORDER BY s.valid_from) AS valid_to
FROM spans s JOIN (SELECT DISTINCT * FROM fare_updates) f USING (msg_id)
