WITH monthly AS (
  SELECT p.category, CAST(month(d.date) AS INTEGER) AS month, sum(d.qty_sold)::DOUBLE / count(d.qty_sold) AS avg_qty
  FROM daily_demand d JOIN product_master p ON d.product_id = p.product_id
  GROUP BY p.category, month(d.date)
), scored AS (
  SELECT *, avg(avg_qty) OVER (PARTITION BY category) AS overall_avg FROM monthly
)
SELECT category, month, avg_qty, overall_avg,
       CASE WHEN overall_avg <> 0 THEN round_even(round(avg_qty / overall_avg * 1000, 9), 0) / 1000 END AS seasonal_index
FROM scored
