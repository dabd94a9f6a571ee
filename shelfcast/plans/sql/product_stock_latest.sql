WITH latest AS (
  SELECT store_id, product_id, date, inventory_level
  FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC, row_ord DESC) AS rn
    FROM store_daily
    WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND inventory_level IS NOT NULL
  ) WHERE rn = 1
)
SELECT product_id, CAST(sum(inventory_level) AS BIGINT) AS current_stock, count(*) AS n_stores,
       min(date) AS oldest_date, max(date) AS latest_date
FROM latest GROUP BY product_id
