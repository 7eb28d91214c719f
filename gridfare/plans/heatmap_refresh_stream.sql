-- The fare map after each block b: serving state of blocks <= b, its 16 newest rows, on the map.
WITH blocks AS (SELECT DISTINCT batch_id AS b FROM fare_updates),
state AS (
  SELECT b.b, f.grid_x, f.grid_y, f.window_start, f.taxis, coalesce(f.fare, 0) AS fare
  FROM blocks b JOIN fare_updates f ON f.batch_id <= b.b
  QUALIFY row_number() OVER (PARTITION BY b.b, f.grid_x, f.grid_y ORDER BY f.window_start DESC, f.msg_id DESC) = 1
), served AS (
  SELECT b, count(*) AS served_cells FROM state GROUP BY b
), top AS (
  SELECT * FROM state
  QUALIFY row_number() OVER (PARTITION BY b ORDER BY window_start DESC, grid_x, grid_y) <= 16
), cells AS (
  SELECT s.b, s.served_cells, gx::INTEGER AS grid_x, gy::INTEGER AS grid_y
  FROM served s, range(4) a(gx), range(4) c(gy)
)
SELECT c.b AS batch_id, c.served_cells, c.grid_x, c.grid_y, coalesce(t.fare, 0) AS fare,
       coalesce('Fare: ' || t.fare || '<br>Taxis: ' || t.taxis, '') AS label
FROM cells c LEFT JOIN top t ON t.b = c.b AND t.grid_x = c.grid_x AND t.grid_y = c.grid_y
