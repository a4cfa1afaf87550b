SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS msg_no,
       'posts_replay' AS topic, encode(value) AS value
FROM post_lines
