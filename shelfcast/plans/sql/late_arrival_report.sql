SELECT date, count(*) AS n_lines,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - date > 1) AS n_late,
       CAST(max(CAST(received_at AS DATE) - date) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - date > 1) / count(*) AS late_share
FROM store_daily WHERE date IS NOT NULL
GROUP BY date
