-- Rows per table by placement of their point: on the map, off it, or unplaced.
WITH pts AS (
  SELECT 'taxi_pings' AS source, details.location.x AS x, details.location.y AS y FROM taxi_pings
  UNION ALL SELECT 'ride_requests', details.pickup_location.x, details.pickup_location.y FROM ride_requests
  UNION ALL SELECT 'ride_done', details.pickup_location.x, details.pickup_location.y FROM ride_done
)
SELECT source,
       CASE WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'unplaced'
            WHEN x >= 0 AND x < 8000 AND y >= 0 AND y < 8000 THEN 'on_map'
            ELSE 'off_map' END AS placement,
       count(*) AS n_rows
FROM pts GROUP BY ALL
