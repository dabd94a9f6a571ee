WITH firsts AS (
  SELECT product_id, arg_min(category, row_ord) AS category
  FROM store_daily WHERE product_id IS NOT NULL AND category IS NOT NULL
  GROUP BY product_id
), prices AS (
  SELECT product_id,
         sum(CAST(CAST(price AS DECIMAL(18,2)) * 100 AS BIGINT)) AS s,
         count(price) AS n
  FROM store_daily WHERE product_id IS NOT NULL
  GROUP BY product_id
)
SELECT p.product_id,
       f.category || ' Item ' || p.product_id AS name,
       f.category,
       CASE WHEN p.n > 0 THEN CAST(sign(p.s) * (abs(p.s) // p.n
            + CASE WHEN 2 * (abs(p.s) % p.n) > p.n THEN 1
                   WHEN 2 * (abs(p.s) % p.n) = p.n AND (abs(p.s) // p.n) % 2 = 1 THEN 1 ELSE 0 END)
            / 100.0 AS DECIMAL(10,2)) END AS unit_price
FROM prices p LEFT JOIN firsts f ON p.product_id = f.product_id
