WITH nums AS (
    SELECT seq, received_at, CAST(try_cast(line AS INTEGER) AS BIGINT) AS v,
           epoch_us(received_at) - epoch_us(received_at) % 10000000 AS w
    FROM stream_lines
    WHERE source = 'nums' AND regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS INTEGER) IS NOT NULL
)
SELECT (rn - 1) // 100 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n, sum(v) AS total
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM nums) GROUP BY window_no
