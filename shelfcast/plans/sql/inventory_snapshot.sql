SELECT product_id,
       CAST(coalesce(sum(inventory_level), 0) AS BIGINT) AS current_stock,
       (SELECT max(received_at) FROM store_daily) AS last_updated
FROM store_daily
WHERE product_id IS NOT NULL AND date = (SELECT max(date) FROM store_daily)
GROUP BY product_id
