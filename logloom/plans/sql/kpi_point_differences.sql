WITH {{shared:kpi_series}}
SELECT kpi_id, "time", value, value - lag(value) OVER p AS diff_prev,
       CASE WHEN lag(value) OVER p <> 0 THEN (value - lag(value) OVER p) / lag(value) OVER p END AS pct_prev,
       lead(value) OVER p - value AS diff_next
FROM s WINDOW p AS (PARTITION BY kpi_id ORDER BY point_no)
