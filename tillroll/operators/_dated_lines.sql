-- Every product line of every dated row, with the row's own promotions for its
-- product (or none), priced; a building block of the product reports.
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, Reference, Business, Promotions, Products,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs WHERE Date IS NOT NULL),
lines AS (
  SELECT rid, Reference AS receipt_ref, Business.ABN AS business_abn, Business.Name AS business_name,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         p.Name AS product_name, p.Cost AS product_cost, p.Price AS product_price,
         p.Quantity AS product_quantity
  FROM docs, unnest(Products) AS t(p)),
promos AS (
  SELECT rid, q.Product AS product_name, q.Discount AS discount, q.Per_Quantity AS per_quantity,
         true AS has_promotion
  FROM docs, unnest(Promotions) AS t(q)),
priced AS (
  SELECT l.*, m.discount, m.per_quantity, coalesce(m.has_promotion, false) AS has_promotion,
         CAST(l.product_cost AS DECIMAL(38,9)) * l.product_quantity AS total_cost,
         CAST(l.product_price AS DECIMAL(38,9)) * l.product_quantity AS total_price,
         CASE WHEN m.per_quantity <> 0
              THEN floor(l.product_quantity / m.per_quantity) * m.per_quantity END AS discount_qlf_qty
  FROM lines l LEFT JOIN promos m ON l.rid = m.rid AND l.product_name = m.product_name)
SELECT *,
       CAST(CASE WHEN discount IS NOT NULL AND (per_quantity = 0 OR discount_qlf_qty > 0)
                 THEN total_price * (CAST(1 AS DECIMAL(1,0)) - discount)
                 ELSE total_price END AS DECIMAL(38,9)) AS price_after_discount,
       CAST(CASE WHEN discount IS NOT NULL AND (per_quantity = 0 OR discount_qlf_qty > 0)
                 THEN total_price * (CAST(1 AS DECIMAL(1,0)) - discount)
                 ELSE total_price END - total_cost AS DECIMAL(38,9)) AS profit,
       coalesce(discount IS NOT NULL AND (per_quantity = 0 OR discount_qlf_qty > 0), false) AS discounted
FROM priced
