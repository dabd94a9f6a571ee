SELECT 'products' AS table_name, count(DISTINCT product_id) AS row_count FROM store_daily
UNION ALL SELECT 'sales', count(*) FROM (SELECT DISTINCT product_id, date FROM store_daily WHERE product_id IS NOT NULL AND date IS NOT NULL)
UNION ALL SELECT 'inventory', count(DISTINCT product_id) FROM store_daily WHERE date = (SELECT max(date) FROM store_daily)
UNION ALL SELECT 'suppliers', count(DISTINCT product_id) FROM store_daily
UNION ALL SELECT 'sales_context', count(*) FROM (SELECT DISTINCT product_id, date FROM store_daily WHERE product_id IS NOT NULL AND date IS NOT NULL)
