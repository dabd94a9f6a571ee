SELECT product_id, count(*) AS n_days, CAST(sum(qty_sold) AS BIGINT) AS total_sold
FROM daily_demand WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY total_sold DESC, product_id
