WITH RECURSIVE nums AS (
    SELECT source, seq, epoch_us(received_at) AS t, CAST(try_cast(line AS INTEGER) AS BIGINT) AS v,
           row_number() OVER (PARTITION BY source ORDER BY received_at, seq) AS rn
    FROM burst_lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS INTEGER) IS NOT NULL
), nxt AS (
    SELECT a.source, a.rn AS s,
           coalesce(min(b.rn) FILTER (WHERE b.t >= a.t + 5000000 OR b.rn = a.rn + 11), max(b.rn) + 1, a.rn + 1) AS e
    FROM nums a LEFT JOIN nums b ON b.source = a.source AND b.rn > a.rn AND b.rn <= a.rn + 11
    GROUP BY a.source, a.rn
), walk(source, s) AS (
    SELECT DISTINCT source, CAST(1 AS BIGINT) FROM nums
    UNION ALL
    SELECT w.source, x.e FROM walk w JOIN nxt x ON x.source = w.source AND x.s = w.s
    WHERE EXISTS (SELECT 1 FROM nums n WHERE n.source = w.source AND n.rn = x.e)
)
SELECT w.source, arg_min(b.seq, b.rn) AS first_seq, arg_max(b.seq, b.rn) AS last_seq,
       make_timestamp(arg_min(b.t, b.rn)) AT TIME ZONE 'UTC' AS opened_at, count(*) AS n, sum(b.v) AS total
FROM walk w
JOIN nxt x ON x.source = w.source AND x.s = w.s
JOIN nums b ON b.source = w.source AND b.rn >= w.s AND b.rn < x.e
GROUP BY w.source, w.s
