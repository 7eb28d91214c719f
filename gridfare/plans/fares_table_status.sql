-- Number of fare rows and whether a heatmap can be drawn.
SELECT count(*) AS row_count, count(*) >= 1 AS has_data FROM fare_updates
