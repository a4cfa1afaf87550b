WITH {{shared:kpi_series}}
SELECT kpi_id, "time", value, label, point_no FROM s
