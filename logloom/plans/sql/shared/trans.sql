msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
    FROM log_messages
    WHERE (topic = 'trans_log' OR topic IS NULL) AND value IS NOT NULL
), lines AS (
    SELECT topic, "partition", "offset", "timestamp", {{utf8:key}} AS branch,
           string_split(regexp_replace(split_part({{utf8:value}}, chr(10), 1), chr(13) || '$', ''), '|') AS p
    FROM msgs
), fields AS (
    SELECT topic, "partition", "offset", "timestamp", branch,
           CASE WHEN len(p) >= 1 THEN regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f1,
           CASE WHEN len(p) >= 2 THEN regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f2,
           CASE WHEN len(p) >= 3 THEN regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f3,
           CASE WHEN len(p) >= 4 THEN regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f4,
           CASE WHEN len(p) >= 5 THEN regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f5,
           CASE WHEN len(p) >= 6 THEN regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f6,
           CASE WHEN len(p) >= 7 THEN regexp_replace(p[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f7,
           CASE WHEN len(p) >= 8 THEN regexp_replace(p[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f8,
           CASE WHEN len(p) >= 9 THEN regexp_replace(p[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f9,
           CASE WHEN len(p) >= 10 THEN regexp_replace(p[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f10,
           CASE WHEN len(p) >= 11 THEN regexp_replace(array_to_string(list_slice(p, 11, len(p)), '|'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS f11
    FROM lines
), typed AS (
    SELECT topic, "partition", "offset", "timestamp", branch,
           CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f1, '%Y-%m-%d') AS DATE) END AS trans_date,
           f2 AS trans_code, f3 AS trans_channel_id,
           CASE WHEN regexp_full_match(f4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                THEN try_cast(regexp_replace(f4, '(\.[0-9]{6})[0-9]+$', '\1') || '+00' AS TIMESTAMPTZ) END AS trans_start_datetime,
           CASE WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                THEN try_cast(regexp_replace(f5, '(\.[0-9]{6})[0-9]+$', '\1') || '+00' AS TIMESTAMPTZ) END AS trans_end_datetime,
           CASE WHEN regexp_full_match(f6, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(f6 AS DOUBLE) END AS trans_cust_time,
           f7 AS trans_org_id, f8 AS trans_clerk, f9 AS trans_return_code, f10 AS trans_err_msg,
           f11 AS trans_tuexdo_name
    FROM fields
), trans AS (
    SELECT * FROM typed
    WHERE trans_date IS NOT NULL AND trans_start_datetime IS NOT NULL
      AND trans_end_datetime IS NOT NULL AND trans_cust_time IS NOT NULL
)
