WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY row_ord DESC) AS rn
    FROM store_daily WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1 AND inventory_level IS NOT NULL
)
SELECT store_id, product_id, count(*) AS n_days,
       count(*) FILTER (WHERE inventory_level <= 0) AS stockout_days,
       min(date) FILTER (WHERE inventory_level <= 0) AS first_stockout,
       max(date) FILTER (WHERE inventory_level <= 0) AS last_stockout
FROM cur GROUP BY store_id, product_id
