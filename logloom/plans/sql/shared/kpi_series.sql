valid AS (
    SELECT DISTINCT kpi_id, "time", value, label FROM metric_points
    WHERE value IS NOT NULL AND NOT isnan(value)
), series AS (
    SELECT kpi_id, "time", avg(value) AS value, max(label) AS label FROM valid GROUP BY kpi_id, "time"
), s AS (
    SELECT *, row_number() OVER (PARTITION BY kpi_id ORDER BY "time") AS point_no FROM series
)
