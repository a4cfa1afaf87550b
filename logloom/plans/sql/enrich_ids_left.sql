WITH ids AS (
    SELECT seq, received_at,
           CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN try_cast(line AS INTEGER) END AS id
    FROM stream_lines WHERE source = 'ids'
)
SELECT i.seq, i.id, u.id IS NOT NULL AS found, u.user_name
FROM ids i LEFT JOIN user_directory u ON u.id = i.id WHERE i.id IS NOT NULL
