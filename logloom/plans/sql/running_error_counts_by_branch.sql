WITH {{shared:trans}}
SELECT branch, count(*) AS n_trans, count(*) FILTER (WHERE (trans_return_code IS NOT NULL AND trans_return_code <> '' AND trans_return_code <> '000000')) AS n_errors,
       max(trans_start_datetime) AS last_start
FROM trans
GROUP BY branch
