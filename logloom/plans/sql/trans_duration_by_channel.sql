WITH {{shared:trans}}
SELECT trans_channel_id,
       make_timestamp(epoch_us(trans_start_datetime) - epoch_us(trans_start_datetime) % 3600000000) AT TIME ZONE 'UTC' AS hour,
       count(*) AS n_trans,
       avg((epoch_us(trans_end_datetime) - epoch_us(trans_start_datetime)) / 1000.0) AS avg_ms,
       max((epoch_us(trans_end_datetime) - epoch_us(trans_start_datetime)) / 1000.0) AS max_ms,
       count(*) FILTER (WHERE trans_end_datetime < trans_start_datetime) AS n_end_before_start
FROM trans GROUP BY 1, 2
