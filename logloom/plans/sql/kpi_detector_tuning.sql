WITH {{shared:kpi_series}}
, f AS (
    SELECT *, avg(value) OVER w30 AS m30, stddev_samp(value) OVER w30 AS s30, avg(value) OVER w60 AS m60, stddev_samp(value) OVER w60 AS s60, avg(value) OVER w120 AS m120, stddev_samp(value) OVER w120 AS s120, avg(value) OVER w240 AS m240, stddev_samp(value) OVER w240 AS s240, avg(value) OVER w480 AS m480, stddev_samp(value) OVER w480 AS s480
    FROM s WINDOW w30 AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), w60 AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), w120 AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING), w240 AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 240 PRECEDING AND 1 PRECEDING), w480 AS (PARTITION BY kpi_id ORDER BY point_no ROWS BETWEEN 480 PRECEDING AND 1 PRECEDING)
), by_width AS (
    SELECT kpi_id, "time", label, 30 AS width, point_no > 30 AS enough, abs(value - m30) AS gap, s30 AS sd FROM f
    UNION ALL
    SELECT kpi_id, "time", label, 60 AS width, point_no > 60 AS enough, abs(value - m60) AS gap, s60 AS sd FROM f
    UNION ALL
    SELECT kpi_id, "time", label, 120 AS width, point_no > 120 AS enough, abs(value - m120) AS gap, s120 AS sd FROM f
    UNION ALL
    SELECT kpi_id, "time", label, 240 AS width, point_no > 240 AS enough, abs(value - m240) AS gap, s240 AS sd FROM f
    UNION ALL
    SELECT kpi_id, "time", label, 480 AS width, point_no > 480 AS enough, abs(value - m480) AS gap, s480 AS sd FROM f
), judged AS (
    SELECT kpi_id, width, factor, label = 1 AS bad, coalesce(enough AND gap > factor * sd, false) AS hit,
           "time" < TIMESTAMPTZ '2026-03-07 00:00:00+00' AS early, label IS NOT NULL AS known
    FROM by_width CROSS JOIN (VALUES (2), (3), (4), (5)) AS t(factor)
), counts AS (
    SELECT kpi_id, width, factor,
           count(*) FILTER (WHERE known AND early AND hit AND bad) AS a,
           count(*) FILTER (WHERE known AND early AND hit <> bad) AS b,
           count(*) FILTER (WHERE known AND NOT early AND hit AND bad) AS tp,
           count(*) FILTER (WHERE known AND NOT early AND hit AND NOT bad) AS fp,
           count(*) FILTER (WHERE known AND NOT early AND NOT hit AND bad) AS fn
    FROM judged GROUP BY ALL
), rated AS (
    SELECT *, CASE WHEN a + b > 0 THEN 2 * a / (2 * a + b) ELSE 0 END AS train_f1 FROM counts
)
SELECT kpi_id, width, factor, CAST(train_f1 AS DOUBLE) AS train_f1, tp, fp, fn FROM rated
QUALIFY row_number() OVER (PARTITION BY kpi_id ORDER BY train_f1 DESC, factor DESC, width) = 1
