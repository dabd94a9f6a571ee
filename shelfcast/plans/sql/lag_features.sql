WITH base AS (SELECT d.sale_id, d.product_id, d.date, d.qty_sold, c.weather_condition, c.is_holiday_promo, CAST(c.price_at_sale AS DOUBLE) AS price_at_sale, p.category FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id JOIN product_master p ON d.product_id = p.product_id)
SELECT sale_id, product_id, date, qty_sold,
       CAST(lag(qty_sold, 7) OVER w AS DOUBLE) AS lag_1_week,
       CAST(lag(qty_sold, 28) OVER w AS DOUBLE) AS lag_4_week
FROM base
WINDOW w AS (PARTITION BY product_id ORDER BY date, sale_id)
