WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", key, value
    FROM log_messages
    WHERE topic = 'trade_log' AND key IS NOT NULL AND value IS NOT NULL
), lines AS (
    SELECT "partition", "offset", "timestamp", {{utf8:key}} AS device,
           regexp_replace(split_part({{utf8:value}}, chr(10), 1), chr(13) || '$', '') AS line
    FROM msgs
), matched AS (
    SELECT *, regexp_extract(line, '^([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[:.,][0-9]+)?) (.*) (.*) ([+-]?[0-9]+) \| (.*)$',
                             ['transTime', 'logLevel', 'className', 'code', 'logContent'], 's') AS g
    FROM lines
    WHERE regexp_matches(line, '^([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[:.,][0-9]+)?) (.*) (.*) ([+-]?[0-9]+) \| (.*)$', 's')
), clock AS (
    SELECT "partition", "offset", "timestamp", device, line, g.transTime AS transTime,
           g.logLevel AS logLevel, g.className AS className, try_cast(g.code AS INTEGER) AS rowNum,
           g.logContent AS logContent,
           CAST(substr(g.transTime, 1, 2) AS BIGINT) AS hh, CAST(substr(g.transTime, 4, 2) AS BIGINT) AS mi,
           CAST(substr(g.transTime, 7, 2) AS BIGINT) AS ss,
           CAST(rpad(left(coalesce(nullif(substr(g.transTime, 10), ''), '0'), 6), 6, '0') AS BIGINT) AS frac,
           epoch_us("timestamp") AS env_us
    FROM matched
), trade AS (
    SELECT "partition", "offset", "timestamp", device, line, transTime, logLevel, className, rowNum, logContent,
           make_timestamp(CASE WHEN c > env_us + 43200000000 THEN c - 86400000000 ELSE c END) AT TIME ZONE 'UTC' AS event_time
    FROM (SELECT *, env_us - (env_us % 86400000000) + ((hh * 3600 + mi * 60 + ss) * 1000000 + frac) AS c
          FROM clock WHERE hh < 24 AND mi < 60 AND ss < 60 AND rowNum IS NOT NULL)
)
SELECT make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AT TIME ZONE 'UTC' AS hour,
       count(DISTINCT device) AS n_devices
FROM trade GROUP BY 1
