-- Arrival time of each fare row on a clock fixed at UTC+3.
SELECT msg_id, strftime(make_timestamp(epoch_us(ingest_ts) + 10800000000::BIGINT), '%Y-%m-%d %H:%M:%S') AS shown
FROM fare_updates
