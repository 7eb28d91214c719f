-- Distinct taxis, distinct idle taxis and pings per minute.
SELECT epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS window_start,
       count(DISTINCT details.id) AS taxis,
       count(DISTINCT details.id) FILTER (WHERE details.state = 'idle') AS idle_taxis,
       count(*) AS pings
FROM taxi_pings
WHERE isfinite("timestamp") AND details.id IS NOT NULL
GROUP BY 1
