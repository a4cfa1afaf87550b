WITH {{shared:kpi_series}}
SELECT kpi_id, "time",
       avg(value) OVER w5 AS mean_5, stddev_samp(value) OVER w5 AS sd_5,
       avg(value) OVER w15 AS mean_15, stddev_samp(value) OVER w15 AS sd_15,
       avg(value) OVER w60 AS mean_60, stddev_samp(value) OVER w60 AS sd_60
FROM s WINDOW w5 AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
              w15 AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
              w60 AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
