WITH {{shared:trans}}
SELECT "partition", "offset", trans_date, trans_code, trans_channel_id, trans_start_datetime,
       trans_end_datetime, trans_cust_time, trans_org_id, trans_clerk, trans_return_code,
       trans_err_msg, trans_tuexdo_name
FROM trans
