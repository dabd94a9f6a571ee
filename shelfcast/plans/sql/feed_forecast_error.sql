SELECT product_id, count(*) AS n_lines,
       count(*) FILTER (WHERE units_sold = 0) AS n_zero,
       avg(CASE WHEN units_sold <> 0 THEN abs(units_sold - demand_forecast) / abs(units_sold) * 100 END) AS mape,
       avg(demand_forecast - units_sold) AS bias
FROM store_daily
WHERE product_id IS NOT NULL AND units_sold IS NOT NULL AND demand_forecast IS NOT NULL
GROUP BY product_id
