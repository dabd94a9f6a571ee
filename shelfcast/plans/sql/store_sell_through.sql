WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY row_ord DESC) AS rn
    FROM store_daily WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1
), recent AS (
  SELECT * FROM cur WHERE date >= (SELECT max(date) FROM store_daily) - INTERVAL 27 DAY
), agg AS (
  SELECT store_id, product_id, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold, count(*) AS n_days,
         arg_max(inventory_level, date) AS closing_stock
  FROM recent GROUP BY store_id, product_id
)
SELECT *, CASE WHEN units_sold + closing_stock > 0 THEN units_sold / (units_sold + closing_stock) END AS sell_through
FROM agg
