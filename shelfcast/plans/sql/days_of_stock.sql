WITH avg_daily AS (
  SELECT product_id, sum(qty_sold)::DOUBLE / count(qty_sold) AS avg_daily
  FROM daily_demand WHERE product_id IS NOT NULL GROUP BY product_id
), pairs AS (
  SELECT s.product_id, t.supplier_id, p.name, p.category, s.current_stock,
         coalesce(a.avg_daily, 1.0) AS avg_daily, t.lead_time_days
  FROM stock_levels s
  JOIN product_master p ON s.product_id = p.product_id
  JOIN supply_terms t ON s.product_id = t.product_id
  LEFT JOIN avg_daily a ON s.product_id = a.product_id
)
SELECT product_id, supplier_id, name, category, current_stock, avg_daily,
       CASE WHEN avg_daily <> 0 THEN round_even(current_stock / avg_daily * 10, 0) / 10 END AS days_of_stock,
       lead_time_days
FROM pairs
