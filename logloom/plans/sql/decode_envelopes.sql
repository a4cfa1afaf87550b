SELECT topic, "partition", "offset", "timestamp", {{utf8:key}} AS key_text,
       {{utf8:value}} AS value_text,
       CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) IS NULL END AS bad_utf8
FROM log_messages
