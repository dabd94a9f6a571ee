WITH deliveries AS (
  SELECT supplier_id, date_diff('day', ordered_on, received_on) AS days
  FROM supply_receipts
  WHERE supplier_id IS NOT NULL AND received_on >= ordered_on
), measured AS (
  SELECT supplier_id, count(*) AS n, CAST(round_even(sum(days)::DOUBLE / count(*), 0) AS INTEGER) AS mean_days,
         stddev_samp(days) AS lead_time_std
  FROM deliveries GROUP BY supplier_id
)
SELECT t.supplier_id, t.product_id, coalesce(m.mean_days, t.lead_time_days) AS lead_time_days, t.min_order_qty,
       coalesce(m.n, 0) AS n_deliveries, m.lead_time_std
FROM supply_terms t LEFT JOIN measured m ON t.supplier_id = m.supplier_id
