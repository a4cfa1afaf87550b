WITH {{shared:markers}}, steps AS (
    SELECT device, regexp_extract(logContent, 'txn=\[([^\]]*)\]', 1) AS trade_id, event_time, "partition", "offset", rowNum
    FROM markers
), trades AS (
    SELECT device, trade_id, min(event_time) AS start_time, max(event_time) AS end_time,
           list(rowNum ORDER BY event_time, "partition", "offset") AS codes
    FROM steps WHERE trade_id <> '' GROUP BY device, trade_id
)
SELECT device, trade_id, start_time, end_time, codes,
       CASE WHEN NOT list_has_all(codes, [234, 190, 406, 204, 423]) THEN 'incomplete'
            WHEN len(codes) > 5 THEN 'repeated'
            WHEN codes <> [234, 190, 406, 204, 423] THEN 'disordered'
            WHEN end_time - start_time >= INTERVAL 90 SECONDS THEN 'slow'
            ELSE 'completed' END AS outcome
FROM trades
