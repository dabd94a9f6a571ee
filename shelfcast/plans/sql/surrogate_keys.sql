SELECT row_number() OVER (ORDER BY product_id, date) AS sale_id, product_id, date
FROM (SELECT DISTINCT product_id, date FROM store_daily WHERE product_id IS NOT NULL AND date IS NOT NULL)
