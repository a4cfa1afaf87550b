WITH cleaned AS (
    SELECT file_name, line_no, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS v
    FROM post_lines
), parts AS (
    SELECT file_name, line_no, string_split(v, chr(9)) AS p FROM cleaned
), posts AS (
    SELECT file_name, line_no, p[1] AS uid, p[2] AS mid, p[3] AS "time",
           CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN try_cast(p[4] AS BIGINT) END AS forward_count,
           CASE WHEN regexp_full_match(p[5], '[0-9]+') THEN try_cast(p[5] AS BIGINT) END AS comment_count,
           CASE WHEN regexp_full_match(p[6], '[0-9]+') THEN try_cast(p[6] AS BIGINT) END AS like_count,
           array_to_string(list_slice(p, 7, len(p)), chr(9)) AS content
    FROM parts WHERE len(p) >= 7
)
SELECT file_name, line_no, uid, mid, "time", forward_count, comment_count, like_count, content FROM posts
