-- Every product line of a Reference joined to every promotion of that Reference
-- for the same product name, priced exactly.
WITH products AS (
  SELECT Reference AS receipt_ref, p.Name AS product_name, p.Cost AS product_cost,
         p.Price AS product_price, p.Quantity AS product_quantity
  FROM receipt_docs, unnest(Products) AS t(p)),
promotions AS (
  SELECT Reference AS receipt_ref, q.Product AS product_name, q.Discount AS discount,
         q.Per_Quantity AS per_quantity
  FROM receipt_docs, unnest(Promotions) AS t(q)),
priced AS (
  SELECT l.*, m.discount, m.per_quantity,
         CAST(l.product_cost AS DECIMAL(38,9)) * l.product_quantity AS total_cost,
         CAST(l.product_price AS DECIMAL(38,9)) * l.product_quantity AS total_price,
         CASE WHEN m.per_quantity <> 0
              THEN floor(l.product_quantity / m.per_quantity) * m.per_quantity END AS discount_qlf_qty
  FROM products l LEFT JOIN promotions m
    ON l.receipt_ref = m.receipt_ref AND l.product_name = m.product_name),
discounted AS (
  SELECT *,
         CASE WHEN discount IS NOT NULL AND (per_quantity = 0 OR discount_qlf_qty > 0)
              THEN total_price * (CAST(1 AS DECIMAL(1,0)) - discount)
              ELSE total_price END AS price_after_discount
  FROM priced)
SELECT receipt_ref, product_name, product_cost, product_price, product_quantity,
       CAST(total_cost AS DECIMAL(38,9)) AS total_cost,
       CAST(total_price AS DECIMAL(38,9)) AS total_price,
       discount, per_quantity,
       CAST(discount_qlf_qty AS DECIMAL(38,3)) AS discount_qlf_qty,
       CAST(price_after_discount AS DECIMAL(38,9)) AS price_after_discount,
       CAST(price_after_discount - total_cost AS DECIMAL(38,9)) AS profit
FROM discounted
