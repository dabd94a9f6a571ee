SELECT product_id, sale_id, date, qty_sold, weather_condition, is_holiday_promo
FROM (
  SELECT d.product_id, d.sale_id, d.date, d.qty_sold, c.weather_condition, c.is_holiday_promo,
         row_number() OVER (PARTITION BY d.product_id ORDER BY d.date, d.sale_id) AS rn
  FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id
  WHERE d.product_id IS NOT NULL
) WHERE rn <= 5
