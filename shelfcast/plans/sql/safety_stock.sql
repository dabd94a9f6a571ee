WITH hist AS (
  SELECT product_id, qty_sold FROM daily_demand
  WHERE product_id IS NOT NULL AND date >= (SELECT max(date) FROM daily_demand) - INTERVAL 6 MONTH
), stats AS (
  SELECT product_id, stddev_samp(CAST(qty_sold AS DOUBLE)) AS demand_std FROM hist GROUP BY product_id
), lead AS (
  SELECT product_id, lead_time_days FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY supplier_id) AS rn
    FROM supply_terms WHERE product_id IS NOT NULL) WHERE rn = 1
)
SELECT s.product_id, l.lead_time_days, s.demand_std, 1.65 * s.demand_std * sqrt(l.lead_time_days) AS safety_stock
FROM stats s JOIN lead l ON s.product_id = l.product_id
