SELECT s.product_id, p.name, p.category, s.current_stock, s.last_updated
FROM stock_levels s JOIN product_master p ON s.product_id = p.product_id
