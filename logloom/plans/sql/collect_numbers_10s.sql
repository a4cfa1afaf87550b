WITH nums AS (
    SELECT seq, received_at, CAST(try_cast(line AS INTEGER) AS BIGINT) AS v,
           epoch_us(received_at) - epoch_us(received_at) % 10000000 AS w
    FROM stream_lines
    WHERE source = 'nums' AND regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS INTEGER) IS NOT NULL
)
SELECT make_timestamp(w) AT TIME ZONE 'UTC' AS window_start, make_timestamp(w + 10000000) AT TIME ZONE 'UTC' AS window_end, list(v ORDER BY seq) AS "values" FROM nums GROUP BY w
