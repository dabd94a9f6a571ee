WITH monthly AS (
  SELECT product_id, CAST(month(date) AS INTEGER) AS month,
         sum(qty_sold)::DOUBLE / count(qty_sold) AS avg_qty
  FROM daily_demand WHERE product_id IS NOT NULL
  GROUP BY product_id, month(date)
), scored AS (
  SELECT *, avg(avg_qty) OVER (PARTITION BY product_id) AS overall_avg FROM monthly
), idx AS (
  SELECT product_id, month, overall_avg,
         ['Jan','Feb','Mar','Apr','Mei','Jun','Jul','Agu','Sep','Okt','Nov','Des'][month] AS month_name,
         CASE WHEN overall_avg <> 0 THEN round_even(round(avg_qty / overall_avg * 1000, 9), 0) / 1000 END AS seasonal_index
  FROM scored
), peak AS (
  SELECT product_id, month_name AS peak_month, seasonal_index AS peak_index
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seasonal_index DESC NULLS LAST, month) AS rn FROM idx)
  WHERE rn = 1 AND overall_avg <> 0
)
SELECT i.product_id,
       round_even(round(max(i.overall_avg) * 100, 9), 0) / 100 AS overall_avg,
       any_value(p.peak_month) AS peak_month,
       any_value(p.peak_index) AS peak_index,
       list({'month': i.month, 'month_name': i.month_name, 'seasonal_index': i.seasonal_index} ORDER BY i.month) AS by_month
FROM idx i LEFT JOIN peak p ON i.product_id = p.product_id
GROUP BY i.product_id
