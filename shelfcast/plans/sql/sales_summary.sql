SELECT product_id, CAST(6 AS INTEGER) AS n_months,
       CAST(sum(qty_sold) AS BIGINT) AS total_sold,
       round_even(CAST(sum(qty_sold) AS DOUBLE) / count(qty_sold) * 100, 0) / 100 AS avg_daily
FROM daily_demand
WHERE product_id IS NOT NULL
  AND date >= (SELECT max(date) FROM daily_demand) - INTERVAL 6 MONTH
GROUP BY product_id
