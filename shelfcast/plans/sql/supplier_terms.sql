WITH products AS (
  SELECT product_id, arg_min(category, CASE WHEN category IS NOT NULL THEN row_ord END) AS category
  FROM store_daily WHERE product_id IS NOT NULL
  GROUP BY product_id
), terms AS (
  SELECT p.product_id,
         coalesce(c.lead_time_min, 7) AS lo,
         coalesce(c.lead_time_max, 14) AS hi,
         coalesce(c.min_order_options, [10]) AS options,
         ('0x' || substr(md5('42:lead:' || p.product_id), 1, 8))::BIGINT AS h_lead,
         ('0x' || substr(md5('42:moq:' || p.product_id), 1, 8))::BIGINT AS h_moq
  FROM products p LEFT JOIN category_policy c ON p.category = c.category
)
SELECT row_number() OVER (ORDER BY product_id) AS supplier_id,
       product_id,
       CAST(lo + h_lead % (hi - lo + 1) AS INTEGER) AS lead_time_days,
       CAST(options[CAST(h_moq % len(options) AS INTEGER) + 1] AS INTEGER) AS min_order_qty
FROM terms
