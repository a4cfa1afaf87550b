WITH {{shared:trans}}
SELECT branch, date_trunc('minute', trans_start_datetime) AS window_start,
       date_trunc('minute', trans_start_datetime) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n_trans, count(*) FILTER (WHERE trans_return_code NOT IN ('000000', '')) AS n_errors
FROM trans WHERE branch IS NOT NULL GROUP BY ALL
