WITH {{shared:kpi_series}}
SELECT kpi_id, make_timestamp(h) AT TIME ZONE 'UTC' AS window_start, count(*) AS n,
       regr_slope(value, (epoch_us("time") - h) / 1e6) AS slope
FROM (SELECT *, epoch_us("time") - epoch_us("time") % 3600000000 AS h FROM s) GROUP BY kpi_id, h
