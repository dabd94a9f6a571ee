WITH reorder AS (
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
), risks AS (
  WITH avg_daily AS (
    SELECT product_id, sum(qty_sold)::DOUBLE / count(qty_sold) AS avg_daily,
           sum(qty_sold) AS total, count(qty_sold) AS n
    FROM daily_demand WHERE product_id IS NOT NULL GROUP BY product_id
  ), pairs AS (
    SELECT s.product_id, t.supplier_id, p.name, p.category, s.current_stock,
           coalesce(a.avg_daily, 1.0) AS avg_daily,
           coalesce(a.total, 1) AS total, coalesce(a.n, 1) AS n, t.lead_time_days
    FROM stock_levels s
    JOIN product_master p ON s.product_id = p.product_id
    JOIN supply_terms t ON s.product_id = t.product_id
    LEFT JOIN avg_daily a ON s.product_id = a.product_id
  ), dos AS (
    SELECT *, CASE WHEN avg_daily <> 0 THEN round_even(current_stock / avg_daily * 10, 0) / 10 END AS days_of_stock
    FROM pairs
  ), labelled AS (
    SELECT *, CASE
        WHEN avg_daily = 0 AND current_stock < 0 THEN 'CRITICAL'
        WHEN days_of_stock < lead_time_days THEN 'CRITICAL'
        WHEN days_of_stock < lead_time_days * 1.5 THEN 'WARNING'
        WHEN current_stock * n > total * 90 THEN 'OVERSTOCK'
        ELSE 'OK' END AS risk
    FROM dos
  )
  SELECT product_id, supplier_id, name, category, current_stock, days_of_stock, lead_time_days, risk
  FROM labelled
), first_supplier AS (
  SELECT product_id, min(supplier_id) AS supplier_id FROM supply_terms GROUP BY product_id
), ranked AS (
  SELECT row_number() OVER (ORDER BY CASE k.risk WHEN 'CRITICAL' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'OVERSTOCK' THEN 3 ELSE 4 END,
                                     k.days_of_stock NULLS LAST, r.product_id) AS priority,
         r.product_id, f.supplier_id, k.risk, k.days_of_stock, r.order_qty, CAST(p.unit_price AS DOUBLE) AS unit_price,
         r.order_qty * CAST(p.unit_price AS DOUBLE) AS cost
  FROM reorder r
  JOIN first_supplier f ON r.product_id = f.product_id
  JOIN risks k ON k.product_id = f.product_id AND k.supplier_id = f.supplier_id
  JOIN product_master p ON p.product_id = r.product_id
  WHERE r.needs_reorder
)
SELECT *, sum(coalesce(cost, 0)) OVER (ORDER BY priority) AS cumulative_cost FROM ranked
