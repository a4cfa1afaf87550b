WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_messages
)
, texts AS (
    SELECT topic, "partition", "offset", {{utf8:value}} AS t FROM msgs WHERE value IS NOT NULL
), parts AS (
    SELECT topic, "partition", "offset", t, string_split_regex(t, '\r?\n') AS p FROM texts
)
SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS line_no,
       CASE WHEN i = len(p) THEN regexp_replace(p[i], '\r$', '') ELSE p[i] END AS line
FROM parts, range(1, len(p) + 1) AS r(i)
WHERE NOT (i = len(p) AND ends_with(t, chr(10)))
