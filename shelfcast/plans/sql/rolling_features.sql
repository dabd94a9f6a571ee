WITH base AS (SELECT d.sale_id, d.product_id, d.date, d.qty_sold, c.weather_condition, c.is_holiday_promo, CAST(c.price_at_sale AS DOUBLE) AS price_at_sale, p.category FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id JOIN product_master p ON d.product_id = p.product_id)
SELECT sale_id, product_id, date,
       CASE WHEN count(qty_sold) OVER w >= 7 THEN avg(CAST(qty_sold AS DOUBLE)) OVER w END AS rolling_avg_4w,
       CASE WHEN count(qty_sold) OVER w >= 7 THEN stddev_samp(CAST(qty_sold AS DOUBLE)) OVER w END AS rolling_std_4w
FROM base
WINDOW w AS (PARTITION BY product_id ORDER BY date, sale_id ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
