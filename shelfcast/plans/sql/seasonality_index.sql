WITH monthly AS (
  SELECT product_id, CAST(month(date) AS INTEGER) AS month,
         sum(qty_sold)::DOUBLE / count(qty_sold) AS avg_qty
  FROM daily_demand WHERE product_id IS NOT NULL
  GROUP BY product_id, month(date)
), scored AS (
  SELECT *, avg(avg_qty) OVER (PARTITION BY product_id) AS overall_avg FROM monthly
)
SELECT product_id, month,
       ['Jan','Feb','Mar','Apr','Mei','Jun','Jul','Agu','Sep','Okt','Nov','Des'][month] AS month_name,
       avg_qty,
       CASE WHEN overall_avg <> 0 THEN round_even(round(avg_qty / overall_avg * 1000, 9), 0) / 1000 END AS seasonal_index
FROM scored
