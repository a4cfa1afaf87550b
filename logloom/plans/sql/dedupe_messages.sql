SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", count(*) AS copies
FROM log_messages GROUP BY topic, "partition", "offset"
