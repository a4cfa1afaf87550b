WITH {{shared:trans}}
, starts AS (
    SELECT branch, trans_return_code,
           epoch_us(trans_start_datetime) - epoch_us(trans_start_datetime) % 600000000 - k * 600000000 AS ws
    FROM trans, range(0, 3) AS r(k)
    WHERE branch IS NOT NULL
)
SELECT branch, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, count(*) AS n_trans,
       count(*) FILTER (WHERE (trans_return_code IS NOT NULL AND trans_return_code <> '' AND trans_return_code <> '000000')) AS n_errors
FROM starts
GROUP BY branch, ws
