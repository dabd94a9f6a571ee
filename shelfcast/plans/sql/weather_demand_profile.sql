WITH base AS (SELECT d.sale_id, d.product_id, d.date, d.qty_sold, c.weather_condition, c.is_holiday_promo, CAST(c.price_at_sale AS DOUBLE) AS price_at_sale, p.category FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id JOIN product_master p ON d.product_id = p.product_id),
agg AS (
  SELECT category, coalesce(weather_condition, 'unknown') AS weather, count(*) AS n_rows, sum(qty_sold) AS s
  FROM base GROUP BY category, coalesce(weather_condition, 'unknown')
), cat AS (
  SELECT category, sum(qty_sold)::DOUBLE / count(*) AS m FROM base GROUP BY category
)
SELECT a.category, a.weather, a.n_rows, a.s::DOUBLE / a.n_rows AS avg_qty,
       CASE WHEN c.m <> 0 THEN (a.s::DOUBLE / a.n_rows) / c.m END AS weather_index
FROM agg a JOIN cat c ON a.category IS NOT DISTINCT FROM c.category
