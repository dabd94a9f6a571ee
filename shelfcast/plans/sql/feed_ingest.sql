SELECT row_ord, date, store_id, product_id, category, inventory_level, units_sold, price, discount,
       weather_condition, holiday_promo, competitor_pricing, seasonality, received_at
FROM store_daily
