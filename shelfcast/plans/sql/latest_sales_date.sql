SELECT max(date) AS latest_date FROM daily_demand
