WITH {{shared:trans}}
SELECT branch, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp(ws + 600000000) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS n_trans, count(*) FILTER (WHERE (trans_return_code IS NOT NULL AND trans_return_code <> '' AND trans_return_code <> '000000')) AS n_errors,
       count(*) FILTER (WHERE (trans_return_code IS NOT NULL AND trans_return_code <> '' AND trans_return_code <> '000000')) / count(*) AS error_rate
FROM (SELECT *, epoch_us(trans_start_datetime) - epoch_us(trans_start_datetime) % 600000000 AS ws
      FROM trans WHERE branch IS NOT NULL)
GROUP BY branch, ws
HAVING count(*) FILTER (WHERE (trans_return_code IS NOT NULL AND trans_return_code <> '' AND trans_return_code <> '000000')) >= 2
