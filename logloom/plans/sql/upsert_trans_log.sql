WITH {{shared:trans}}
SELECT topic, "partition", "offset", trans_date, trans_code, trans_start_datetime, trans_end_datetime,
       trans_cust_time, trans_return_code, trans_err_msg
FROM trans
