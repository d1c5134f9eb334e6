WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, Reference, Products, Promotions FROM receipt_docs),
lines AS (
  SELECT rid, p.Name AS product_name, count(*) AS num_lines
  FROM docs, unnest(Products) AS t(p) WHERE p.Name IS NOT NULL GROUP BY ALL),
promos AS (
  SELECT rid, q.Product AS product_name, count(*) AS num_promotions
  FROM docs, unnest(Promotions) AS t(q) WHERE q.Product IS NOT NULL GROUP BY ALL)
SELECT d.Reference AS receipt_ref, l.product_name, m.num_promotions, l.num_lines
FROM lines l JOIN promos m ON l.rid = m.rid AND l.product_name = m.product_name
JOIN docs d ON d.rid = l.rid
WHERE m.num_promotions >= 2
