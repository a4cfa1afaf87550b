SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp",
       timestampType, CAST(make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 86400000000) AS DATE) AS ingest_date
FROM log_messages
