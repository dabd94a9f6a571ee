WITH dup_pm AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM product_master WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)),
dup_dd AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM daily_demand WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)),
dup_dc AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM demand_context WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)),
dup_sl AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM stock_levels WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)),
dup_st AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM supply_terms WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1))
SELECT 'product_master' AS table_name, 'pk_null' AS rule, (SELECT count(*) FROM product_master WHERE product_id IS NULL) AS violations
UNION ALL SELECT 'product_master', 'pk_duplicate', (SELECT v FROM dup_pm)
UNION ALL SELECT 'product_master', 'not_null_name', (SELECT count(*) FROM product_master WHERE name IS NULL)
UNION ALL SELECT 'product_master', 'too_long_product_id', (SELECT count(*) FROM product_master WHERE length(product_id) > 50)
UNION ALL SELECT 'product_master', 'too_long_name', (SELECT count(*) FROM product_master WHERE length(name) > 200)
UNION ALL SELECT 'product_master', 'too_long_category', (SELECT count(*) FROM product_master WHERE length(category) > 100)
UNION ALL SELECT 'daily_demand', 'pk_null', (SELECT count(*) FROM daily_demand WHERE sale_id IS NULL)
UNION ALL SELECT 'daily_demand', 'pk_duplicate', (SELECT v FROM dup_dd)
UNION ALL SELECT 'daily_demand', 'not_null_date', (SELECT count(*) FROM daily_demand WHERE date IS NULL)
UNION ALL SELECT 'daily_demand', 'not_null_qty_sold', (SELECT count(*) FROM daily_demand WHERE qty_sold IS NULL)
UNION ALL SELECT 'daily_demand', 'fk_missing', (SELECT count(*) FROM daily_demand d WHERE d.product_id IS NOT NULL AND d.product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL))
UNION ALL SELECT 'demand_context', 'pk_null', (SELECT count(*) FROM demand_context WHERE sale_id IS NULL)
UNION ALL SELECT 'demand_context', 'pk_duplicate', (SELECT v FROM dup_dc)
UNION ALL SELECT 'demand_context', 'not_null_is_holiday_promo', (SELECT count(*) FROM demand_context WHERE is_holiday_promo IS NULL)
UNION ALL SELECT 'demand_context', 'too_long_weather_condition', (SELECT count(*) FROM demand_context WHERE length(weather_condition) > 50)
UNION ALL SELECT 'demand_context', 'too_long_seasonality', (SELECT count(*) FROM demand_context WHERE length(seasonality) > 20)
UNION ALL SELECT 'demand_context', 'fk_missing', (SELECT count(*) FROM demand_context c WHERE c.sale_id IS NOT NULL AND c.sale_id NOT IN (SELECT sale_id FROM daily_demand WHERE sale_id IS NOT NULL))
UNION ALL SELECT 'stock_levels', 'pk_null', (SELECT count(*) FROM stock_levels WHERE product_id IS NULL)
UNION ALL SELECT 'stock_levels', 'pk_duplicate', (SELECT v FROM dup_sl)
UNION ALL SELECT 'stock_levels', 'not_null_current_stock', (SELECT count(*) FROM stock_levels WHERE current_stock IS NULL)
UNION ALL SELECT 'stock_levels', 'fk_missing', (SELECT count(*) FROM stock_levels s WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL))
UNION ALL SELECT 'supply_terms', 'pk_null', (SELECT count(*) FROM supply_terms WHERE supplier_id IS NULL)
UNION ALL SELECT 'supply_terms', 'pk_duplicate', (SELECT v FROM dup_st)
UNION ALL SELECT 'supply_terms', 'not_null_lead_time_days', (SELECT count(*) FROM supply_terms WHERE lead_time_days IS NULL)
UNION ALL SELECT 'supply_terms', 'fk_missing', (SELECT count(*) FROM supply_terms t WHERE t.product_id IS NOT NULL AND t.product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL))
