SELECT sale_id, date, CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM daily_demand
