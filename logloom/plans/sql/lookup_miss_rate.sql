WITH ids AS (
    SELECT seq, received_at,
           CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN try_cast(line AS INTEGER) END AS id
    FROM stream_lines WHERE source = 'ids'
)
SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3600000000) AT TIME ZONE 'UTC' AS hour,
       count(*) AS n_lines, count(*) FILTER (WHERE i.id IS NULL) AS n_rejected,
       count(*) FILTER (WHERE i.id IS NOT NULL AND u.id IS NOT NULL) AS n_found,
       count(*) FILTER (WHERE i.id IS NOT NULL AND u.id IS NULL) AS n_missing
FROM ids i LEFT JOIN user_directory u ON u.id = i.id
GROUP BY 1
