WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, Business.Name AS business_name, Products FROM receipt_docs),
names AS (
  SELECT DISTINCT rid, business_name, p.Name AS product_name
  FROM docs, unnest(Products) AS t(p) WHERE p.Name IS NOT NULL)
SELECT a.business_name, a.product_name AS product_a, b.product_name AS product_b, count(*) AS num_receipts
FROM names a JOIN names b ON a.rid = b.rid AND a.product_name < b.product_name
GROUP BY ALL
