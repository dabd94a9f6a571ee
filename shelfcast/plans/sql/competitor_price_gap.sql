SELECT d.product_id, count(*) AS n_days,
       CAST(sum(c.price_at_sale - c.competitor_pricing) AS DOUBLE) / count(*) AS avg_gap,
       count(*) FILTER (WHERE c.price_at_sale > c.competitor_pricing) / count(*) AS share_above
FROM daily_demand d JOIN demand_context c ON d.sale_id = c.sale_id
WHERE d.product_id IS NOT NULL AND c.price_at_sale IS NOT NULL AND c.competitor_pricing IS NOT NULL
GROUP BY d.product_id
