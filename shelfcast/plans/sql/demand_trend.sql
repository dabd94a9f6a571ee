WITH rows AS (
  SELECT product_id, qty_sold,
         row_number() OVER (PARTITION BY product_id ORDER BY date, sale_id) AS rn,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM daily_demand
  WHERE product_id IS NOT NULL
    AND date >= (SELECT max(date) FROM daily_demand) - INTERVAL 3 MONTH
), halves AS (
  SELECT product_id,
         sum(CASE WHEN rn <= n // 2 THEN qty_sold END)::DOUBLE / count(CASE WHEN rn <= n // 2 THEN qty_sold END) AS first_half,
         sum(CASE WHEN rn > n // 2 THEN qty_sold END)::DOUBLE / count(CASE WHEN rn > n // 2 THEN qty_sold END) AS second_half,
         sum(CASE WHEN n >= 7 AND rn > n - 7 THEN qty_sold END)::DOUBLE / count(CASE WHEN n >= 7 AND rn > n - 7 THEN qty_sold END) AS ma7
  FROM rows GROUP BY product_id
)
SELECT product_id, CAST(3 AS INTEGER) AS n_months,
       round_even(CASE WHEN first_half IS NULL THEN NULL
                       WHEN first_half = 0 THEN 0.0
                       ELSE (second_half - first_half) / first_half * 100 END * 100, 0) / 100 AS growth_rate,
       round_even(first_half * 100, 0) / 100 AS avg_first_half,
       round_even(second_half * 100, 0) / 100 AS avg_second_half,
       round_even(ma7 * 100, 0) / 100 AS ma7_latest
FROM halves
