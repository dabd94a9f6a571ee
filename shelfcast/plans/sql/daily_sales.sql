SELECT product_id, date, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS qty_sold
FROM store_daily
WHERE product_id IS NOT NULL AND date IS NOT NULL
GROUP BY product_id, date
