WITH rows AS (
  SELECT p.category, d.qty_sold, c.is_holiday_promo
  FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id
  JOIN product_master p ON d.product_id = p.product_id
), agg AS (
  SELECT category,
         count(*) FILTER (WHERE is_holiday_promo) AS n_promo,
         count(*) FILTER (WHERE NOT is_holiday_promo) AS n_regular,
         sum(qty_sold) FILTER (WHERE is_holiday_promo)::DOUBLE / count(qty_sold) FILTER (WHERE is_holiday_promo) AS promo_avg,
         sum(qty_sold) FILTER (WHERE NOT is_holiday_promo)::DOUBLE / count(qty_sold) FILTER (WHERE NOT is_holiday_promo) AS regular_avg
  FROM rows GROUP BY category
)
SELECT *, CASE WHEN regular_avg <> 0 THEN (promo_avg - regular_avg) / regular_avg * 100 END AS uplift_pct FROM agg
