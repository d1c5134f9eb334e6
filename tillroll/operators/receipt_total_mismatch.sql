WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, Reference, source_file, Total, Products, Promotions
  FROM receipt_docs WHERE Total IS NOT NULL AND len(Products) > 0),
lines AS (
  SELECT rid, p.Name AS product_name, p.Price AS price, p.Quantity AS quantity
  FROM docs, unnest(Products) AS t(p)),
promos AS (
  SELECT rid, q.Product AS product_name, q.Discount AS discount, q.Per_Quantity AS per_quantity
  FROM docs, unnest(Promotions) AS t(q)),
priced AS (
  SELECT l.rid,
         CAST(l.price AS DECIMAL(38,9)) * l.quantity AS total_price, m.discount, m.per_quantity,
         CASE WHEN m.per_quantity <> 0 THEN floor(l.quantity / m.per_quantity) * m.per_quantity END AS q
  FROM lines l LEFT JOIN promos m ON l.rid = m.rid AND l.product_name = m.product_name),
sums AS (
  SELECT rid, round(sum(CASE WHEN discount IS NOT NULL AND (per_quantity = 0 OR q > 0)
                             THEN total_price * (CAST(1 AS DECIMAL(1,0)) - discount)
                             ELSE total_price END), 2) AS computed
  FROM priced GROUP BY rid)
SELECT d.Reference AS receipt_ref, d.source_file, d.Total AS total,
       CAST(s.computed AS DECIMAL(38,2)) AS computed_total,
       CAST(d.Total - s.computed AS DECIMAL(38,2)) AS difference
FROM docs d JOIN sums s ON d.rid = s.rid
WHERE s.computed <> d.Total
