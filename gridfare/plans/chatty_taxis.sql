-- The ten taxis with the most pings and their share of all pings.
SELECT CAST(row_number() OVER (ORDER BY n_pings DESC, taxi_id) AS INTEGER) AS rank, taxi_id, n_pings,
       n_pings / (SELECT count(*) FROM taxi_pings) AS share
FROM (SELECT details.id AS taxi_id, count(*) AS n_pings FROM taxi_pings
      WHERE details.id IS NOT NULL GROUP BY 1)
ORDER BY n_pings DESC, taxi_id LIMIT 10
