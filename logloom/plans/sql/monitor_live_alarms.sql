WITH {{shared:trans}}, hourly AS (
    SELECT *, make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AT TIME ZONE 'UTC' AS batch_hour
    FROM trans
), counts AS (
    SELECT branch, batch_hour, count(*) AS n,
           count(*) FILTER (WHERE trans_return_code NOT IN ('000000', '')) AS e
    FROM hourly WHERE branch IS NOT NULL GROUP BY ALL
), running AS (
    SELECT branch, batch_hour, CAST(sum(n) OVER w AS BIGINT) AS n, CAST(sum(e) OVER w AS BIGINT) AS e
    FROM counts WINDOW w AS (PARTITION BY branch ORDER BY batch_hour)
), entries AS (
    SELECT *, n >= 20 AND e * 20 > n AS listed FROM running
), steps AS (
    SELECT *, lag(n) OVER w AS old_n, lag(e) OVER w AS old_e, lag(listed) OVER w AS was_listed
    FROM entries WINDOW w AS (PARTITION BY branch ORDER BY batch_hour)
)
SELECT 'slow_transaction' AS rule, batch_hour, true AS is_add, branch, topic, "partition", "offset", trans_code,
       trans_cust_time, CAST(NULL AS BIGINT) AS n_trans, CAST(NULL AS BIGINT) AS n_errors
FROM hourly WHERE trans_cust_time > 2
UNION ALL
SELECT 'branch_alarm', batch_hour, false, branch, NULL, NULL, NULL, NULL, NULL, old_n, old_e FROM steps WHERE was_listed
UNION ALL
SELECT 'branch_alarm', batch_hour, true, branch, NULL, NULL, NULL, NULL, NULL, n, e FROM steps WHERE listed
