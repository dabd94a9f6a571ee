WITH rows AS (
  SELECT p.category, CAST(date_trunc('month', d.date) AS DATE) AS month, d.qty_sold
  FROM daily_demand d JOIN product_master p ON d.product_id = p.product_id
)
SELECT 'month' AS grain, category, month, count(*) AS n_rows, CAST(sum(qty_sold) AS BIGINT) AS total_sold
FROM rows GROUP BY category, month
UNION ALL
SELECT 'category', category, NULL, count(*), CAST(sum(qty_sold) AS BIGINT) FROM rows GROUP BY category
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(qty_sold) AS BIGINT) FROM rows
