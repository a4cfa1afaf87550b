WITH RECURSIVE nums AS (
    SELECT seq, epoch_us(received_at) AS t, CAST(try_cast(line AS INTEGER) AS BIGINT) AS v,
           row_number() OVER (ORDER BY seq) AS rn
    FROM stream_lines
    WHERE source = 'nums' AND regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS INTEGER) IS NOT NULL
), total AS (
    SELECT count(*) AS n FROM nums
), nxt AS (
    SELECT a.rn AS s,
           least(coalesce(min(b.rn) FILTER (WHERE b.t >= a.t + 5000000), a.rn + 11), a.rn + 11,
                 (SELECT n FROM total) + 1) AS e
    FROM nums a LEFT JOIN nums b ON b.rn > a.rn AND b.rn <= a.rn + 10
    GROUP BY a.rn, a.t
), walk(s) AS (
    SELECT 1 WHERE (SELECT n FROM total) > 0
    UNION ALL
    SELECT x.e FROM walk w JOIN nxt x ON x.s = w.s WHERE x.e <= (SELECT n FROM total)
)
SELECT a.seq AS first_seq, make_timestamp(a.t) AT TIME ZONE 'UTC' AS opened_at,
       count(*) AS n, sum(b.v) AS total
FROM walk w
JOIN nxt x ON x.s = w.s
JOIN nums a ON a.rn = w.s
JOIN nums b ON b.rn >= w.s AND b.rn < x.e
GROUP BY a.seq, a.t
