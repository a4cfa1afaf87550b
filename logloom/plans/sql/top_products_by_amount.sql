WITH o AS (
    SELECT id, lower(regexp_replace(pro_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS pro_id, amount
    FROM product_orders
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, pro_id) AS INTEGER) AS rank, pro_id, total_amount, n_lines
FROM (SELECT pro_id, CAST(sum(amount) AS BIGINT) AS total_amount, count(*) AS n_lines FROM o
      WHERE pro_id IS NOT NULL AND amount IS NOT NULL GROUP BY pro_id)
ORDER BY total_amount DESC, pro_id LIMIT 10
