SELECT row_ord, date, store_id, product_id, category, region, inventory_level, units_sold, demand_forecast,
       price, discount, weather_condition, holiday_promo, competitor_pricing, seasonality, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY row_ord DESC) AS rn
  FROM store_daily
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
