WITH {{shared:trans}}
, per_hour AS (
    SELECT branch, epoch_us("timestamp") - epoch_us("timestamp") % 3600000000 AS h, count(*) AS d
    FROM trans WHERE branch IS NOT NULL AND (trans_return_code IS NOT NULL AND trans_return_code <> '' AND trans_return_code <> '000000')
    GROUP BY branch, h
), totals AS (
    SELECT branch, h, sum(d) OVER (PARTITION BY branch ORDER BY h) AS new_n,
           sum(d) OVER (PARTITION BY branch ORDER BY h) - d AS old_n
    FROM per_hour
)
SELECT branch, make_timestamp(h) AT TIME ZONE 'UTC' AS batch_hour, false AS is_add, CAST(old_n AS BIGINT) AS n_errors
FROM totals WHERE old_n > 0
UNION ALL
SELECT branch, make_timestamp(h) AT TIME ZONE 'UTC' AS batch_hour, true AS is_add, CAST(new_n AS BIGINT) AS n_errors
FROM totals
