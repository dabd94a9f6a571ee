SELECT d.sale_id, d.product_id, d.date, d.qty_sold, c.weather_condition, c.is_holiday_promo,
       CAST(c.price_at_sale AS DOUBLE) AS price_at_sale, p.category
FROM daily_demand d
JOIN demand_context c ON d.sale_id = c.sale_id
JOIN product_master p ON d.product_id = p.product_id
