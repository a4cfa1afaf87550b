WITH {{shared:kpi_series}}
, f AS (
    SELECT kpi_id, "time", value, label, point_no,
           CASE WHEN point_no > 30 THEN avg(value) OVER h END AS forecast,
           CASE WHEN point_no > 30 THEN stddev_samp(value) OVER h END AS sd
    FROM s WINDOW h AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), flags AS (
    SELECT *, value - forecast AS residual, coalesce(abs(value - forecast) > 3 * sd, false) AS flagged FROM f
)
, runs AS (
    SELECT *, point_no - row_number() OVER (PARTITION BY kpi_id ORDER BY point_no) AS grp FROM flags WHERE flagged
)
SELECT kpi_id, arg_min("time", point_no) AS "time", arg_min(value, point_no) AS value, count(*) AS stretch_len
FROM runs GROUP BY kpi_id, grp
