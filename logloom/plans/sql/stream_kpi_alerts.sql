WITH {{shared:kpi_series}}, f AS (
    SELECT *, value - avg(value) OVER h AS residual, stddev_samp(value) OVER h AS sd,
           max(point_no) OVER (PARTITION BY kpi_id) AS last_no
    FROM s WINDOW h AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), runs AS (
    SELECT *, point_no - row_number() OVER (PARTITION BY kpi_id ORDER BY point_no) AS run
    FROM f WHERE point_no > 30 AND abs(residual) > 3 * sd
)
SELECT kpi_id, min("time") AS start_time, max("time") AS end_time, count(*) AS n_points,
       first(residual ORDER BY abs(residual) DESC, "time") AS peak_residual, max(point_no) = max(last_no) AS is_open
FROM runs GROUP BY kpi_id, run
