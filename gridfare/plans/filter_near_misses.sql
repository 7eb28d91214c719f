-- Values that differ from 'idle' or 'completed' only by case or surrounding white space.
WITH v AS (
  SELECT 'taxi_pings' AS source, details.state AS value, 'idle' AS target FROM taxi_pings
  UNION ALL SELECT 'ride_done', details.status, 'completed' FROM ride_done
)
SELECT source, value, count(*) AS n_rows
FROM v
WHERE value <> target AND lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = target
GROUP BY ALL
