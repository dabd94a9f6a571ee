WITH daily AS (
  WITH cur AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY row_ord DESC) AS rn
      FROM store_daily WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
    ) WHERE rn = 1
  )
  SELECT product_id, date, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS qty_sold, count(DISTINCT store_id) AS n_stores
  FROM cur GROUP BY product_id, date
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date DESC) AS back FROM daily
)
SELECT product_id, max(date) AS last_date, count(*) AS n_days,
       CAST(max(qty_sold) FILTER (WHERE back = 7) AS DOUBLE) AS lag_1_week,
       CAST(max(qty_sold) FILTER (WHERE back = 28) AS DOUBLE) AS lag_4_week,
       CASE WHEN count(*) >= 7 THEN avg(CAST(qty_sold AS DOUBLE)) FILTER (WHERE back <= 28) END AS rolling_avg_4w,
       CASE WHEN count(*) >= 7 THEN stddev_samp(CAST(qty_sold AS DOUBLE)) FILTER (WHERE back <= 28) END AS rolling_std_4w
FROM ranked GROUP BY product_id
