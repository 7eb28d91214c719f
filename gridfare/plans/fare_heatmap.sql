-- The 16 newest serving rows placed on the 4 x 4 map with hover labels.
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
)
SELECT c.grid_x, c.grid_y, coalesce(t.fare, 0) AS fare,
       coalesce('Fare: ' || t.fare || '<br>Taxis: ' || t.taxis, '') AS label
FROM cells c LEFT JOIN top t ON t.grid_x = c.grid_x AND t.grid_y = c.grid_y
