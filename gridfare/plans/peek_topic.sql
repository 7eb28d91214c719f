-- The ten earliest messages of each landed topic.
(SELECT 'telem' AS topic, msg_id, ingest_ts FROM taxi_pings ORDER BY msg_id LIMIT 10)
UNION ALL (SELECT 'ride_req', msg_id, ingest_ts FROM ride_requests ORDER BY msg_id LIMIT 10)
UNION ALL (SELECT 'ride_done', msg_id, ingest_ts FROM ride_done ORDER BY msg_id LIMIT 10)
UNION ALL (SELECT 'fares', msg_id, ingest_ts FROM fare_updates ORDER BY msg_id LIMIT 10)
