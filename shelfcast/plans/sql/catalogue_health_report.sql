WITH anchor AS (SELECT max(date) AS d FROM daily_demand),
summary AS (
  SELECT product_id, CAST(sum(qty_sold) AS BIGINT) AS total_sold_6m,
         round_even(sum(qty_sold)::DOUBLE / count(qty_sold) * 100, 0) / 100 AS avg_daily_6m
  FROM daily_demand
  WHERE product_id IS NOT NULL AND date >= (SELECT d FROM anchor) - INTERVAL 6 MONTH
  GROUP BY product_id
), trend_rows AS (
  SELECT product_id, qty_sold,
         row_number() OVER (PARTITION BY product_id ORDER BY date, sale_id) AS rn,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM daily_demand
  WHERE product_id IS NOT NULL AND date >= (SELECT d FROM anchor) - INTERVAL 3 MONTH
), halves AS (
  SELECT product_id,
         sum(CASE WHEN rn <= n // 2 THEN qty_sold END)::DOUBLE / count(CASE WHEN rn <= n // 2 THEN qty_sold END) AS f,
         sum(CASE WHEN rn > n // 2 THEN qty_sold END)::DOUBLE / count(CASE WHEN rn > n // 2 THEN qty_sold END) AS s,
         sum(CASE WHEN n >= 7 AND rn > n - 7 THEN qty_sold END)::DOUBLE / count(CASE WHEN n >= 7 AND rn > n - 7 THEN qty_sold END) AS ma7
  FROM trend_rows GROUP BY product_id
), trend AS (
  SELECT product_id,
         round_even(CASE WHEN f IS NULL THEN NULL WHEN f = 0 THEN 0.0 ELSE (s - f) / f * 100 END * 100, 0) / 100 AS growth_rate,
         round_even(ma7 * 100, 0) / 100 AS ma7_latest
  FROM halves
), monthly AS (
  SELECT product_id, CAST(month(date) AS INTEGER) AS month, sum(qty_sold)::DOUBLE / count(qty_sold) AS avg_qty
  FROM daily_demand WHERE product_id IS NOT NULL GROUP BY product_id, month(date)
), scored AS (
  SELECT *, avg(avg_qty) OVER (PARTITION BY product_id) AS overall_avg FROM monthly
), idx AS (
  SELECT product_id, month, overall_avg,
         ['Jan','Feb','Mar','Apr','Mei','Jun','Jul','Agu','Sep','Okt','Nov','Des'][month] AS month_name,
         CASE WHEN overall_avg <> 0 THEN round_even(round(avg_qty / overall_avg * 1000, 9), 0) / 1000 END AS seasonal_index
  FROM scored
), peak AS (
  SELECT product_id, month_name AS peak_month
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seasonal_index DESC NULLS LAST, month) AS rn FROM idx)
  WHERE rn = 1 AND overall_avg <> 0
), avg_daily AS (
  SELECT product_id, sum(qty_sold)::DOUBLE / count(qty_sold) AS avg_daily,
         sum(qty_sold) AS total, count(qty_sold) AS n
  FROM daily_demand WHERE product_id IS NOT NULL GROUP BY product_id
), pairs AS (
  SELECT s.product_id, t.supplier_id, s.current_stock, coalesce(a.avg_daily, 1.0) AS avg_daily,
         coalesce(a.total, 1) AS total, coalesce(a.n, 1) AS n, t.lead_time_days
  FROM stock_levels s
  JOIN product_master p ON s.product_id = p.product_id
  JOIN supply_terms t ON s.product_id = t.product_id
  LEFT JOIN avg_daily a ON s.product_id = a.product_id
), dos AS (
  SELECT *, CASE WHEN avg_daily <> 0 THEN round_even(current_stock / avg_daily * 10, 0) / 10 END AS days_of_stock FROM pairs
), risk AS (
  SELECT product_id, lead_time_days, risk FROM (
    SELECT *, CASE
        WHEN avg_daily = 0 AND current_stock < 0 THEN 'CRITICAL'
        WHEN days_of_stock < lead_time_days THEN 'CRITICAL'
        WHEN days_of_stock < lead_time_days * 1.5 THEN 'WARNING'
        WHEN current_stock * n > total * 90 THEN 'OVERSTOCK'
        ELSE 'OK' END AS risk,
      row_number() OVER (PARTITION BY product_id ORDER BY supplier_id) AS rn
    FROM dos) WHERE rn = 1
), stock AS (
  SELECT s.product_id, s.current_stock FROM stock_levels s JOIN product_master p ON s.product_id = p.product_id
)
SELECT p.product_id, p.name, p.category, st.current_stock, su.total_sold_6m, su.avg_daily_6m,
       tr.growth_rate, tr.ma7_latest, pk.peak_month, r.lead_time_days, r.risk
FROM product_master p
LEFT JOIN stock st ON p.product_id = st.product_id
LEFT JOIN summary su ON p.product_id = su.product_id
LEFT JOIN trend tr ON p.product_id = tr.product_id
LEFT JOIN peak pk ON p.product_id = pk.product_id
LEFT JOIN risk r ON p.product_id = r.product_id
