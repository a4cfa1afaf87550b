WITH {{shared:kpi_series}}
, f AS (
    SELECT kpi_id, "time", value, label, point_no,
           CASE WHEN point_no > 30 THEN avg(value) OVER h END AS forecast,
           CASE WHEN point_no > 30 THEN stddev_samp(value) OVER h END AS sd
    FROM s WINDOW h AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), flags AS (
    SELECT *, value - forecast AS residual, coalesce(abs(value - forecast) > 3 * sd, false) AS flagged FROM f
)
SELECT kpi_id, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM (SELECT kpi_id, count(*) FILTER (WHERE flagged AND label = 1) AS tp,
             count(*) FILTER (WHERE flagged AND label <> 1) AS fp,
             count(*) FILTER (WHERE NOT flagged AND label = 1) AS fn
      FROM flags WHERE label IS NOT NULL GROUP BY kpi_id)
