SELECT sale_id, product_id, date, qty_sold
FROM daily_demand
WHERE product_id IS NOT NULL
  AND date >= (SELECT max(date) FROM daily_demand) - INTERVAL 6 MONTH
