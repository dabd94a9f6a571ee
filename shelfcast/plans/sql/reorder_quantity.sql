WITH hist AS (
  SELECT product_id, qty_sold FROM daily_demand
  WHERE product_id IS NOT NULL AND date >= (SELECT max(date) FROM daily_demand) - INTERVAL 6 MONTH
), stats AS (
  SELECT product_id, sum(qty_sold)::DOUBLE / count(qty_sold) AS avg_daily,
         stddev_samp(CAST(qty_sold AS DOUBLE)) AS demand_std
  FROM hist GROUP BY product_id
), sup AS (
  SELECT product_id, lead_time_days, min_order_qty FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY supplier_id) AS rn
    FROM supply_terms WHERE product_id IS NOT NULL) WHERE rn = 1
), calc AS (
  SELECT s.product_id, k.current_stock, s.avg_daily * u.lead_time_days AS forecast_demand,
         1.65 * s.demand_std * sqrt(u.lead_time_days) AS safety_stock,
         CAST(coalesce(u.min_order_qty, 1) AS INTEGER) AS min_order_qty
  FROM stats s JOIN sup u ON s.product_id = u.product_id JOIN stock_levels k ON s.product_id = k.product_id
), needs AS (
  SELECT *, greatest(0.0, forecast_demand + coalesce(safety_stock, 0.0) - current_stock) AS need FROM calc
)
SELECT product_id, current_stock, forecast_demand, safety_stock, need, min_order_qty,
       need > 0 AS needs_reorder, greatest(need, CAST(min_order_qty AS DOUBLE)) AS order_qty
FROM needs
