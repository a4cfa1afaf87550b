WITH d AS (
    SELECT topic, "partition", "offset", any_value("timestamp") AS ts, count(*) AS copies
    FROM log_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, CAST(make_timestamp(epoch_us(ts) - epoch_us(ts) % 86400000000) AS DATE) AS day,
       count(*) AS n_messages, sum(copies) AS n_delivered,
       (sum(copies) - count(*)) / sum(copies) AS repeat_share
FROM d GROUP BY 1, 2
