WITH {{shared:trans}}
SELECT "partition", "offset", branch, trans_date, trans_code, trans_return_code, trans_err_msg,
       CAST(json_object('branch', branch, 'trans_date', strftime(trans_date, '%Y-%m-%d'),
                        'trans_code', trans_code, 'trans_return_code', trans_return_code,
                        'trans_err_msg', trans_err_msg) AS VARCHAR) AS payload
FROM trans WHERE (trans_return_code IS NOT NULL AND trans_return_code <> '' AND trans_return_code <> '000000')
