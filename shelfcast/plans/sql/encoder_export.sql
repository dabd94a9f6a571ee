WITH base AS (SELECT d.sale_id, d.product_id, d.date, d.qty_sold, c.weather_condition, c.is_holiday_promo, CAST(c.price_at_sale AS DOUBLE) AS price_at_sale, p.category FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id JOIN product_master p ON d.product_id = p.product_id),
labels AS (
  SELECT DISTINCT 'weather_condition' AS column_name, coalesce(weather_condition, 'unknown') AS label FROM base
  UNION
  SELECT DISTINCT 'category', coalesce(category, 'unknown') FROM base
), codes AS (
  SELECT column_name, label,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY label COLLATE "binary") - 1 AS INTEGER) AS code
  FROM labels
)
SELECT column_name, list(label ORDER BY code) AS classes,
       map(list(label ORDER BY code), list(code ORDER BY code)) AS mapping
FROM codes GROUP BY column_name
