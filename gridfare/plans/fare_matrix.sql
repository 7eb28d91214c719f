-- The fare heatmap in wide form, one row per map row.
WITH state AS (
  SELECT grid_x, grid_y, window_start, taxis, coalesce(fare, 0) AS fare
  FROM fare_updates
  QUALIFY row_number() OVER (PARTITION BY grid_x, grid_y ORDER BY window_start DESC, msg_id DESC) = 1
), top AS (
  SELECT * FROM state ORDER BY window_start DESC, grid_x, grid_y LIMIT 16
), cells AS (
  SELECT gx::INTEGER AS grid_x, gy::INTEGER AS grid_y
  FROM range(4) a(gx), range(4) b(gy)
  WHERE EXISTS (SELECT 1 FROM fare_updates)
), heat AS (
  SELECT c.grid_x, c.grid_y, coalesce(t.fare, 0) AS fare
  FROM cells c LEFT JOIN top t ON t.grid_x = c.grid_x AND t.grid_y = c.grid_y
)
SELECT grid_y,
       max(fare) FILTER (WHERE grid_x = 0) AS x0, max(fare) FILTER (WHERE grid_x = 1) AS x1,
       max(fare) FILTER (WHERE grid_x = 2) AS x2, max(fare) FILTER (WHERE grid_x = 3) AS x3
FROM heat GROUP BY grid_y
