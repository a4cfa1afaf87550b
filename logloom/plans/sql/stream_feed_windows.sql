WITH RECURSIVE nums AS (
    SELECT source, received_at, seq, epoch_us(received_at) // 10000000 AS k, CAST(try_cast(line AS INTEGER) AS BIGINT) AS v,
           row_number() OVER (PARTITION BY source, epoch_us(received_at) // 10000000 ORDER BY received_at, seq) AS rn
    FROM burst_lines WHERE regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS INTEGER) IS NOT NULL
), f(source, k, rn, acc) AS (
    SELECT source, k, rn, v FROM nums WHERE rn = 1
    UNION ALL
    SELECT n.source, n.k, n.rn, CAST(trunc((f.acc + n.v) / 2) AS BIGINT)
    FROM f JOIN nums n ON n.source = f.source AND n.k = f.k AND n.rn = f.rn + 1
), folds AS (
    SELECT source, k, arg_max(acc, rn) AS folded FROM f GROUP BY source, k
)
SELECT source, make_timestamp(k * 10000000) AT TIME ZONE 'UTC' AS window_start, count(*) AS n,
       CAST(sum(v) AS BIGINT) AS total, min(v) AS min_v, max(v) AS max_v, list(v ORDER BY rn) AS "values",
       any_value(folded) AS folded
FROM nums JOIN folds USING (source, k) GROUP BY source, k
