SELECT s.product_id, t.supplier_id, p.name, s.current_stock, t.lead_time_days
FROM stock_levels s
JOIN product_master p ON s.product_id = p.product_id
JOIN supply_terms t ON s.product_id = t.product_id
ORDER BY s.current_stock, s.product_id, t.supplier_id
