WITH ids AS (
    SELECT seq, received_at,
           CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN try_cast(line AS INTEGER) END AS id
    FROM stream_lines WHERE source = 'ids'
)
SELECT seq, id FROM ids WHERE id IS NOT NULL
