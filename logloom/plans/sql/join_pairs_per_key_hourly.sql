WITH toks AS (
    SELECT seq, source, regexp_split_to_array(lower(line), '[^a-z0-9_]+') AS t
    FROM stream_lines WHERE source IN ('left', 'right')
), keyed AS (
    SELECT seq, source, t[1] AS key,
           CASE WHEN regexp_full_match(t[2], '[0-9]+') THEN try_cast(t[2] AS BIGINT) END AS value,
           CASE WHEN regexp_full_match(t[3], '[0-9]+') THEN try_cast(t[3] AS BIGINT) END AS ts_ms
    FROM toks WHERE len(t) >= 3
), ok AS (
    SELECT * FROM keyed WHERE key <> '' AND value IS NOT NULL AND ts_ms IS NOT NULL
)
, pairs AS (
    SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.value AS left_value, r.value AS right_value,
           l.ts_ms AS left_ts_ms, r.ts_ms AS right_ts_ms, l.ts_ms - l.ts_ms % 5000 AS w
    FROM ok l JOIN ok r ON l.key = r.key AND l.ts_ms - l.ts_ms % 5000 = r.ts_ms - r.ts_ms % 5000
    WHERE l.source = 'left' AND r.source = 'right'
)
SELECT key, make_timestamp((w - w % 3600000) * 1000) AT TIME ZONE 'UTC' AS hour, count(*) AS n_pairs,
       CAST(sum(CAST(left_value AS HUGEINT) * right_value) AS BIGINT) AS value_product_sum
FROM pairs GROUP BY key, w - w % 3600000
