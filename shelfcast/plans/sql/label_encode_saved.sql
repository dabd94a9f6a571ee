WITH base AS (SELECT d.sale_id, d.product_id, d.date, d.qty_sold, c.weather_condition, c.is_holiday_promo, CAST(c.price_at_sale AS DOUBLE) AS price_at_sale, p.category FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id JOIN product_master p ON d.product_id = p.product_id)
SELECT sale_id,
       CAST(CASE coalesce(weather_condition, 'unknown') WHEN 'Cloudy' THEN 0 WHEN 'Rainy' THEN 1
            WHEN 'Snowy' THEN 2 WHEN 'Sunny' THEN 3 END AS INTEGER) AS weather_encoded,
       CAST(CASE coalesce(category, 'unknown') WHEN 'Clothing' THEN 0 WHEN 'Electronics' THEN 1
            WHEN 'Furniture' THEN 2 WHEN 'Groceries' THEN 3 WHEN 'Toys' THEN 4 END AS INTEGER) AS category_encoded
FROM base
