SELECT count(*) AS n_rows, count(DISTINCT product_id) AS n_products, count(DISTINCT store_id) AS n_stores
FROM store_daily
