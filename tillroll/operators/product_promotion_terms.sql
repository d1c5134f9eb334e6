-- Lines with the terms of each promotion for them, 0 when none.
WITH products AS (
  SELECT Reference AS receipt_ref, p.Name AS product_name, p.Cost AS product_cost,
         p.Price AS product_price, p.Quantity AS product_quantity
  FROM receipt_docs, unnest(Products) AS t(p)),
promotions AS (
  SELECT Reference AS receipt_ref, q.Product AS product_name, q.Discount AS discount,
         q.Per_Quantity AS per_quantity
  FROM receipt_docs, unnest(Promotions) AS t(q))
SELECT l.receipt_ref, l.product_name, l.product_cost, l.product_price, l.product_quantity,
       coalesce(m.discount, CAST(0 AS DECIMAL(5,4))) AS discount,
       coalesce(m.per_quantity, 0) AS per_quantity
FROM products l LEFT JOIN promotions m
  ON l.receipt_ref = m.receipt_ref AND l.product_name = m.product_name
