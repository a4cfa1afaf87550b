WITH o AS (
    SELECT id, lower(regexp_replace(pro_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS pro_id, amount
    FROM product_orders
)
SELECT id, rank, pro_id, amount FROM (
    SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY amount DESC, pro_id ASC NULLS LAST) AS INTEGER) AS rank,
           pro_id, amount
    FROM o WHERE amount IS NOT NULL)
WHERE rank <= 3
