WITH RECURSIVE nums AS (
    SELECT epoch_us(received_at) - epoch_us(received_at) % 10000000 AS w,
           CAST(try_cast(line AS INTEGER) AS BIGINT) AS v,
           row_number() OVER (PARTITION BY epoch_us(received_at) - epoch_us(received_at) % 10000000
                              ORDER BY seq) AS rn
    FROM stream_lines
    WHERE source = 'nums' AND regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS INTEGER) IS NOT NULL
), f(w, rn, acc) AS (
    SELECT w, rn, v FROM nums WHERE rn = 1
    UNION ALL
    SELECT n.w, n.rn,
           CASE WHEN f.acc + n.v >= 0 THEN (f.acc + n.v) // 2 ELSE -((-(f.acc + n.v)) // 2) END
    FROM f JOIN nums n ON n.w = f.w AND n.rn = f.rn + 1
)
SELECT make_timestamp(w) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(w + 10000000) AT TIME ZONE 'UTC' AS window_end,
       max(rn) AS n, arg_max(acc, rn) AS folded
FROM f GROUP BY w
