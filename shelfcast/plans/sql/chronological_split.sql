WITH base AS (SELECT d.sale_id, d.product_id, d.date, d.qty_sold, c.weather_condition, c.is_holiday_promo, CAST(c.price_at_sale AS DOUBLE) AS price_at_sale, p.category FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id JOIN product_master p ON d.product_id = p.product_id),
labels AS (
  SELECT DISTINCT 'weather_condition' AS column_name, coalesce(weather_condition, 'unknown') AS label FROM base
  UNION
  SELECT DISTINCT 'category', coalesce(category, 'unknown') FROM base
), codes AS (
  SELECT column_name, label,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY label COLLATE "binary") - 1 AS INTEGER) AS code
  FROM labels
), feats AS (
  SELECT b.product_id, b.date, CAST(month(b.date) AS INTEGER) AS month,
         CAST(weekofyear(b.date) AS INTEGER) AS week_of_year, b.is_holiday_promo,
         w.code AS weather_encoded, b.price_at_sale AS price,
         CAST(lag(b.qty_sold, 7) OVER s AS DOUBLE) AS lag_1_week,
         CAST(lag(b.qty_sold, 28) OVER s AS DOUBLE) AS lag_4_week,
         CASE WHEN count(b.qty_sold) OVER r >= 7 THEN avg(CAST(b.qty_sold AS DOUBLE)) OVER r END AS rolling_avg_4w,
         CASE WHEN count(b.qty_sold) OVER r >= 7 THEN stddev_samp(CAST(b.qty_sold AS DOUBLE)) OVER r END AS rolling_std_4w,
         c.code AS category_encoded, b.qty_sold AS target
  FROM base b
  JOIN codes w ON w.column_name = 'weather_condition' AND w.label = coalesce(b.weather_condition, 'unknown')
  JOIN codes c ON c.column_name = 'category' AND c.label = coalesce(b.category, 'unknown')
  WINDOW s AS (PARTITION BY b.product_id ORDER BY b.date, b.sale_id),
         r AS (PARTITION BY b.product_id ORDER BY b.date, b.sale_id ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), matrix AS (
  SELECT * FROM feats
  WHERE product_id IS NOT NULL AND date IS NOT NULL AND month IS NOT NULL AND week_of_year IS NOT NULL
    AND is_holiday_promo IS NOT NULL AND weather_encoded IS NOT NULL AND price IS NOT NULL
    AND lag_1_week IS NOT NULL AND lag_4_week IS NOT NULL AND rolling_avg_4w IS NOT NULL
    AND rolling_std_4w IS NOT NULL AND category_encoded IS NOT NULL AND target IS NOT NULL
)
, dates AS (SELECT date, row_number() OVER (ORDER BY date) AS rk, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM matrix))
SELECT m.*, CASE WHEN d.rk <= floor(0.8 * d.n) THEN 'train' ELSE 'test' END AS split
FROM matrix m JOIN dates d ON m.date = d.date
