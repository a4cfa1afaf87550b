WITH {{shared:trans}}, rows AS (
    SELECT *, trans_return_code NOT IN ('000000', '') AS failed, trans_cust_time > 1 AS slow FROM trans
), entered AS (
    SELECT 'branch_errors' AS rule, branch AS group_value, CAST(600 AS BIGINT) AS size, trans_start_datetime AS t, failed, slow FROM rows
    UNION ALL
    SELECT 'clerk_errors', trans_clerk, 86400, trans_start_datetime, failed, slow FROM rows
    UNION ALL
    SELECT 'slow_codes', trans_code, 3600, trans_start_datetime, failed, slow FROM rows
), counts AS (
    SELECT rule, group_value, size, epoch_us(t) // (size * 1000000) AS k, count(*) AS n_trans,
           count(*) FILTER (WHERE failed) AS n_errors, count(*) FILTER (WHERE slow) AS n_slow
    FROM entered WHERE group_value <> '' GROUP BY ALL
)
SELECT rule, group_value, make_timestamp(k * size * 1000000) AT TIME ZONE 'UTC' AS window_start,
       make_timestamp((k + 1) * size * 1000000) AT TIME ZONE 'UTC' AS window_end, n_trans, n_errors, n_slow
FROM counts WHERE CASE WHEN rule = 'slow_codes' THEN n_slow >= 5 ELSE n_errors >= 2 END
