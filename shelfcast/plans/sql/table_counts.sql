SELECT 'product_master' AS table_name, count(*) AS row_count FROM product_master
UNION ALL SELECT 'daily_demand', count(*) FROM daily_demand
UNION ALL SELECT 'demand_context', count(*) FROM demand_context
UNION ALL SELECT 'stock_levels', count(*) FROM stock_levels
UNION ALL SELECT 'supply_terms', count(*) FROM supply_terms
