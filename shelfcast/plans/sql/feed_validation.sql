SELECT DISTINCT row_ord, rule FROM (
  SELECT row_ord, 'missing_date' AS rule FROM store_daily WHERE date IS NULL
  UNION ALL SELECT row_ord, 'missing_store' FROM store_daily WHERE store_id IS NULL
  UNION ALL SELECT row_ord, 'missing_product' FROM store_daily WHERE product_id IS NULL
  UNION ALL SELECT row_ord, 'long_category' FROM store_daily WHERE length(category) > 100
  UNION ALL SELECT row_ord, 'negative_units' FROM store_daily WHERE units_sold < 0
  UNION ALL SELECT row_ord, 'negative_inventory' FROM store_daily WHERE inventory_level < 0
)
