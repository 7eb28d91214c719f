-- Distinct events of each topic in time order, with the pause before each.
WITH e AS (
  SELECT 'telem' AS topic, msg_id, ingest_ts, to_json(details) AS d, "timestamp" AS t, event_type FROM taxi_pings
  UNION ALL SELECT 'ride_req', msg_id, ingest_ts, to_json(details), "timestamp", event_type FROM ride_requests
  UNION ALL SELECT 'ride_done', msg_id, ingest_ts, to_json(details), "timestamp", event_type FROM ride_done
), firsts AS (
  SELECT topic, t, arg_min(msg_id, (ingest_ts, msg_id)) AS msg_id
  FROM e WHERE isfinite(t) GROUP BY topic, d, t, event_type
)
SELECT topic, row_number() OVER w AS line_no, msg_id, coalesce(t - lag(t) OVER w, 0) AS wait_seconds
FROM firsts WINDOW w AS (PARTITION BY topic ORDER BY t, msg_id)
