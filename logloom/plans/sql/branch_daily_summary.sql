WITH {{shared:trans}}
SELECT branch, trans_date, count(*) AS n_trans,
       count(*) FILTER (WHERE (trans_return_code IS NOT NULL AND trans_return_code <> '' AND trans_return_code <> '000000')) AS n_errors,
       count(DISTINCT nullif(trans_clerk, '')) AS n_clerks,
       avg(trans_cust_time) AS avg_cust_time
FROM trans
GROUP BY branch, trans_date
