WITH {{shared:trans}}, busy AS (
    SELECT branch, epoch_us(trans_start_datetime) // 600000000 AS k, count(*) AS n,
           count(*) FILTER (WHERE trans_return_code NOT IN ('000000', '')) AS e, avg(trans_cust_time) AS c
    FROM trans WHERE branch IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT branch, k, lead(k) OVER (PARTITION BY branch ORDER BY k) AS following FROM busy
), points AS (
    SELECT branch, k, n, e, c FROM busy
    UNION ALL
    SELECT branch, unnest(range(k + 1, following)), 0, 0, NULL FROM gaps WHERE following - k <= 144
), series AS (
    SELECT branch, 'n_trans' AS kpi, k, CAST(n AS DOUBLE) AS value FROM points
    UNION ALL
    SELECT branch, 'n_errors', k, CAST(e AS DOUBLE) FROM points
    UNION ALL
    SELECT branch, 'cust_time', k, c FROM points WHERE c IS NOT NULL
), f AS (
    SELECT *, row_number() OVER (PARTITION BY branch, kpi ORDER BY k) AS i, avg(value) OVER h AS m, stddev_samp(value) OVER h AS sd
    FROM series WINDOW h AS (PARTITION BY branch, kpi ORDER BY k ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT branch, kpi, make_timestamp(k * 600000000) AT TIME ZONE 'UTC' AS window_start, value,
       CASE WHEN i > 30 THEN m END AS forecast, coalesce(i > 30 AND abs(value - m) > 3 * sd, false) AS flagged
FROM f
