WITH {{shared:kpi_series}}, points AS (
    SELECT *, epoch_us("time") - epoch_us("time") % 3600000000 AS h,
           (5 * value + 4 * coalesce(lag(value, 1) OVER p, 0) + 3 * coalesce(lag(value, 2) OVER p, 0)
            + 2 * coalesce(lag(value, 3) OVER p, 0) + coalesce(lag(value, 4) OVER p, 0))
           / (CASE least(point_no, 5) WHEN 1 THEN 5 WHEN 2 THEN 9 WHEN 3 THEN 12 WHEN 4 THEN 14 ELSE 15 END) AS wma
    FROM s WINDOW p AS (PARTITION BY kpi_id ORDER BY point_no)
), hours AS (
    SELECT kpi_id, h, count(*) AS n, arg_max(value, "time") AS last_value, avg(value) AS mean, max(value) AS max_v,
           min(value) AS min_v, stddev_samp(value) AS stddev, arg_max(wma, "time") AS wma_5,
           regr_slope(value, (epoch_us("time") - h) / 1e6) AS slope, max(label) AS label
    FROM points GROUP BY kpi_id, h
)
SELECT kpi_id, make_timestamp(h) AT TIME ZONE 'UTC' AS window_start, n, last_value, mean, max_v, min_v, stddev,
       wma_5, slope, mean - lag(mean) OVER (PARTITION BY kpi_id ORDER BY h) AS mean_change, label
FROM hours
