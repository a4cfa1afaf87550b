WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_messages
)
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing
FROM msgs GROUP BY topic, "partition"
