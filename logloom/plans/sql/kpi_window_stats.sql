WITH {{shared:kpi_series}}
SELECT kpi_id, max("time") AS "time", make_timestamp(h) AT TIME ZONE 'UTC' AS window_start, count(*) AS n,
       arg_max(value, "time") AS last_value, avg(value) AS mean, max(value) AS max_v, min(value) AS min_v,
       stddev_samp(value) AS stddev
FROM (SELECT *, epoch_us("time") - epoch_us("time") % 3600000000 AS h FROM s) GROUP BY kpi_id, h
