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
SELECT seq, source, key, value, ts_ms, make_timestamp(ts_ms * 1000) AT TIME ZONE 'UTC' AS event_time FROM ok
