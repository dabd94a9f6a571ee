WITH totals AS (
  SELECT p.category, d.product_id, CAST(sum(d.qty_sold) AS BIGINT) AS total_sold
  FROM daily_demand d JOIN product_master p ON d.product_id = p.product_id
  GROUP BY p.category, d.product_id
)
SELECT category, CAST(sales_rank AS INTEGER) AS sales_rank, product_id, total_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sold DESC, product_id) AS sales_rank FROM totals
) WHERE sales_rank <= 5
