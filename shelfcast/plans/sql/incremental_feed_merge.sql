WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY row_ord DESC) AS rn
    FROM store_daily WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1
)
SELECT product_id, date, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS qty_sold
FROM cur GROUP BY product_id, date
