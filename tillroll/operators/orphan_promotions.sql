WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, Reference, Products, Promotions FROM receipt_docs),
names AS (
  SELECT DISTINCT rid, p.Name AS product_name FROM docs, unnest(Products) AS t(p)
  WHERE p.Name IS NOT NULL),
promos AS (
  SELECT rid, Reference, q.Product AS product_name, q.Discount AS discount, q.Per_Quantity AS per_quantity
  FROM docs, unnest(Promotions) AS t(q))
SELECT m.Reference AS receipt_ref, m.product_name, m.discount, m.per_quantity
FROM promos m
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.rid = m.rid AND n.product_name = m.product_name)
