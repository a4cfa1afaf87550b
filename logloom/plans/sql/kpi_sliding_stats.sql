WITH {{shared:kpi_series}}
SELECT kpi_id, make_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, count(*) AS n, avg(value) AS mean, max(value) AS max_v
FROM (SELECT kpi_id, value, epoch_us("time") - epoch_us("time") % 900000000 - k * 900000000 AS ws FROM s, range(0, 4) r(k))
GROUP BY kpi_id, ws
