WITH monthly AS (
  SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(qty_sold) AS BIGINT) AS total_qty
  FROM daily_demand WHERE product_id IS NOT NULL
  GROUP BY product_id, date_trunc('month', date)
)
SELECT m.product_id, m.month, m.total_qty, p.total_qty AS prev_total,
       CASE WHEN p.total_qty <> 0 THEN (m.total_qty - p.total_qty)::DOUBLE / p.total_qty * 100 END AS growth_pct
FROM monthly m
LEFT JOIN monthly p ON m.product_id = p.product_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
