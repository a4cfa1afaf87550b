WITH {{shared:trans}}, again AS (
    SELECT * REPLACE (regexp_replace(f4, ',([0-9]+)$', '.\1') AS f4, regexp_replace(f5, ',([0-9]+)$', '.\1') AS f5,
                      nullif(f6, '') AS f6)
    FROM fields f
    WHERE NOT EXISTS (SELECT 1 FROM trans t WHERE t.topic IS NOT DISTINCT FROM f.topic
                        AND t."partition" = f."partition" AND t."offset" = f."offset")
), retyped AS (
    SELECT *, CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(f1, '%Y-%m-%d') AS DATE) END AS trans_date,
           CASE WHEN regexp_full_match(f4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                THEN try_cast(regexp_replace(f4, '(\.[0-9]{6})[0-9]+$', '\1') || '+00' AS TIMESTAMPTZ) END AS started,
           CASE WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                THEN try_cast(regexp_replace(f5, '(\.[0-9]{6})[0-9]+$', '\1') || '+00' AS TIMESTAMPTZ) END AS ended,
           CASE WHEN regexp_full_match(f6, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f6 AS DOUBLE) END AS cust_time
    FROM again
)
SELECT topic, "partition", "offset", branch, trans_date, f2 AS trans_code, f3 AS trans_channel_id,
       started AS trans_start_datetime, ended AS trans_end_datetime, cust_time AS trans_cust_time,
       f7 AS trans_org_id, f8 AS trans_clerk, f9 AS trans_return_code, f10 AS trans_err_msg,
       f11 AS trans_tuexdo_name
FROM retyped
WHERE trans_date IS NOT NULL AND started IS NOT NULL AND ended IS NOT NULL
  AND (f6 IS NULL OR cust_time IS NOT NULL)
