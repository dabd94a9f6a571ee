WITH lines AS (
  SELECT store_id, product_id, date, CAST(received_at AS DATE) AS day, max(row_ord) AS row_ord, arg_max(units_sold, row_ord) AS units
  FROM (SELECT DISTINCT store_id, product_id, date, received_at, row_ord, coalesce(units_sold, 0) AS units_sold FROM store_daily)
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
), best AS (
  SELECT *, max(row_ord) OVER before AS old_ord, arg_max(units, row_ord) OVER before AS old_units
  FROM lines
  WINDOW before AS (PARTITION BY store_id, product_id, date ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), changes AS (
  SELECT day, count(*) FILTER (WHERE old_ord IS NULL) AS n_new, count(*) FILTER (WHERE old_ord IS NOT NULL) AS n_replaced,
         CAST(sum(units - coalesce(old_units, 0)) AS BIGINT) AS units_change, min(date) AS oldest_date
  FROM best WHERE old_ord IS NULL OR row_ord > old_ord
  GROUP BY day
)
SELECT d.day AS commit_date, coalesce(n_new, 0) AS n_new, coalesce(n_replaced, 0) AS n_replaced,
       coalesce(units_change, 0) AS units_change, oldest_date
FROM (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM store_daily) d LEFT JOIN changes c ON d.day = c.day
