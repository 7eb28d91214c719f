-- Groups of equal payloads per table: first arrival and number of copies.
WITH e AS (
  SELECT 'taxi_pings' AS source, msg_id, ingest_ts, to_json(details) AS d, "timestamp", event_type FROM taxi_pings
  UNION ALL SELECT 'ride_requests', msg_id, ingest_ts, to_json(details), "timestamp", event_type FROM ride_requests
  UNION ALL SELECT 'ride_done', msg_id, ingest_ts, to_json(details), "timestamp", event_type FROM ride_done
)
SELECT source, arg_min(msg_id, (ingest_ts, msg_id)) AS msg_id, count(*) AS copies
FROM e GROUP BY source, d, "timestamp", event_type
