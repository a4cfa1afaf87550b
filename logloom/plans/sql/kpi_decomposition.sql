WITH {{shared:kpi_series}}
, st AS (
    SELECT kpi_id, avg(value) AS mu, stddev_samp(value) AS sd, count(*) AS n FROM s GROUP BY kpi_id
), t AS (
    SELECT s.*, st.mu, st.sd,
           CASE WHEN point_no > 30 AND point_no <= st.n - 30 THEN avg(value) OVER c END AS trend,
           (epoch_us("time") // 3600000000) % 24 AS hod
    FROM s JOIN st USING (kpi_id)
    WINDOW c AS (PARTITION BY s.kpi_id ORDER BY point_no ROWS BETWEEN 30 PRECEDING AND 30 FOLLOWING)
), season AS (
    SELECT kpi_id, hod, avg(value - trend) AS season FROM t WHERE trend IS NOT NULL GROUP BY kpi_id, hod
)
SELECT t.kpi_id, "time", CASE WHEN value > -1 THEN ln(1 + value) END AS log1p_value,
       CASE WHEN sd <> 0 THEN (value - mu) / sd END AS z, trend, season.season,
       CASE WHEN trend IS NOT NULL THEN value - trend - season.season END AS residual
FROM t LEFT JOIN season USING (kpi_id, hod)
