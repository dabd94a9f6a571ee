SELECT product_id, supplier_id, lead_time_days, min_order_qty
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY supplier_id) AS rn
  FROM supply_terms WHERE product_id IS NOT NULL
) WHERE rn = 1
