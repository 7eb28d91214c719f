-- Per map cell and hour of the end of each idle stretch (the taxi_idle_sessions rule), stretches
-- ending there, distinct taxis, mean and longest length and mean pings.
WITH p AS (
  SELECT msg_id, details.id AS taxi_id, "timestamp" AS ts, coalesce(details.state = 'idle', false) AS idle,
         CASE WHEN isfinite(details.location.x) THEN floor(details.location.x / 2000) END AS grid_x,
         CASE WHEN isfinite(details.location.y) THEN floor(details.location.y / 2000) END AS grid_y
  FROM taxi_pings
  WHERE details.id IS NOT NULL AND isfinite("timestamp")
), neighbours AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(idle) OVER w AS prev_idle
  FROM p WINDOW w AS (PARTITION BY taxi_id ORDER BY ts, msg_id)
), starts AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR NOT prev_idle OR ts - prev_ts > 120 THEN 1 ELSE 0 END AS is_start
  FROM neighbours WHERE idle
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY taxi_id ORDER BY ts, msg_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM starts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_id, session_no ORDER BY ts, msg_id) AS pos_first,
         row_number() OVER (PARTITION BY taxi_id, session_no ORDER BY ts DESC, msg_id DESC) AS pos_last
  FROM numbered
), sessions AS (
SELECT taxi_id,
       epoch_ms(floor(min(ts) * 1000)::BIGINT) AS session_start,
       epoch_ms(floor(max(ts) * 1000)::BIGINT) AS session_end,
       max(ts) - min(ts) AS duration_seconds,
       count(*) AS pings,
       count(DISTINCT CASE WHEN grid_x IS NOT NULL AND grid_y IS NOT NULL THEN (grid_x, grid_y) END) AS distinct_cells,
       max(grid_x) FILTER (WHERE pos_first = 1) AS first_grid_x, max(grid_y) FILTER (WHERE pos_first = 1) AS first_grid_y,
       max(grid_x) FILTER (WHERE pos_last = 1) AS last_grid_x, max(grid_y) FILTER (WHERE pos_last = 1) AS last_grid_y
FROM ranked
GROUP BY taxi_id, session_no
)
SELECT last_grid_x AS grid_x, last_grid_y AS grid_y, date_trunc('hour', session_end) AS hour_start,
       count(*) AS stretches, count(DISTINCT taxi_id) AS taxis, avg(duration_seconds) AS avg_duration_seconds,
       max(duration_seconds) AS max_duration_seconds, avg(pings) AS avg_pings
FROM sessions
WHERE last_grid_x >= 0 AND last_grid_x < 4 AND last_grid_y >= 0 AND last_grid_y < 4
GROUP BY ALL
