WITH {{shared:kpi_series}}
SELECT kpi_id, "time", value, avg(value) OVER w AS sma_5,
       (5 * value + 4 * coalesce(lag(value, 1) OVER p, 0) + 3 * coalesce(lag(value, 2) OVER p, 0)
        + 2 * coalesce(lag(value, 3) OVER p, 0) + coalesce(lag(value, 4) OVER p, 0))
       / (5 + CASE WHEN point_no > 1 THEN 4 ELSE 0 END + CASE WHEN point_no > 2 THEN 3 ELSE 0 END
            + CASE WHEN point_no > 3 THEN 2 ELSE 0 END + CASE WHEN point_no > 4 THEN 1 ELSE 0 END) AS wma_5
FROM s WINDOW p AS (PARTITION BY kpi_id ORDER BY point_no),
              w AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
