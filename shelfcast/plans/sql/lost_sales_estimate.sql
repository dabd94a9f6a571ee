WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY row_ord DESC) AS rn
    FROM store_daily WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1 AND units_sold IS NOT NULL AND inventory_level IS NOT NULL
), rows AS (
  SELECT *, dayofweek(date) AS dow, inventory_level > 0 AS in_stock FROM cur
), by_dow AS (
  SELECT store_id, product_id, dow, sum(units_sold)::DOUBLE / count(*) AS dow_mean
  FROM rows WHERE in_stock GROUP BY store_id, product_id, dow
), overall AS (
  SELECT store_id, product_id, sum(units_sold)::DOUBLE / count(*) AS baseline_daily
  FROM rows WHERE in_stock GROUP BY store_id, product_id
), outs AS (
  SELECT r.store_id, r.product_id, r.units_sold, o.baseline_daily,
         coalesce(d.dow_mean, o.baseline_daily) AS expected
  FROM rows r
  LEFT JOIN by_dow d ON r.store_id = d.store_id AND r.product_id = d.product_id AND r.dow = d.dow
  LEFT JOIN overall o ON r.store_id = o.store_id AND r.product_id = o.product_id
  WHERE NOT r.in_stock
)
SELECT store_id, product_id, count(*) AS stockout_days, CAST(sum(units_sold) AS BIGINT) AS units_sold_on_stockout,
       max(baseline_daily) AS baseline_daily, sum(CASE WHEN expected IS NOT NULL THEN greatest(0.0, expected - units_sold) END) AS lost_units
FROM outs GROUP BY store_id, product_id
