WITH ranked AS (
  SELECT product_id, qty_sold,
         row_number() OVER (PARTITION BY product_id ORDER BY date DESC, sale_id DESC) AS rn
  FROM daily_demand WHERE product_id IS NOT NULL
), per_product AS (
  SELECT product_id, count(*) AS n_rows, sum(qty_sold) AS s,
         sum(qty_sold) FILTER (WHERE rn <= 28)::DOUBLE / count(qty_sold) FILTER (WHERE rn <= 28) AS own
  FROM ranked GROUP BY product_id
), catalogue AS (
  SELECT p.product_id, p.category, coalesce(x.n_rows, 0) AS n_rows, x.s, x.own
  FROM product_master p LEFT JOIN per_product x ON p.product_id = x.product_id
), cats AS (
  SELECT category, sum(s)::DOUBLE / sum(n_rows) AS m
  FROM catalogue WHERE n_rows >= 28 AND category IS NOT NULL GROUP BY category
)
SELECT c.product_id, c.n_rows,
       CASE WHEN c.n_rows >= 28 THEN 'own' ELSE 'category' END AS source,
       CASE WHEN c.n_rows >= 28 THEN c.own ELSE k.m END AS forecast_daily
FROM catalogue c LEFT JOIN cats k ON c.category = k.category
