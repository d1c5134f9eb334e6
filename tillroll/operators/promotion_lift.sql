-- Units per line under a qualifying promotion of the same row against full-price lines.
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, Business.Name AS business_name, Products, Promotions,
         CAST(year(coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))) AS INTEGER) AS year
  FROM receipt_docs WHERE Date IS NOT NULL),
lines AS (
  SELECT rid, business_name, year, row_number() OVER () AS lid, p.Name AS product_name,
         p.Quantity AS quantity
  FROM docs, unnest(Products) AS t(p)),
promos AS (
  SELECT rid, q.Product AS product_name, q.Discount AS discount, q.Per_Quantity AS per_quantity
  FROM docs, unnest(Promotions) AS t(q)),
flags AS (
  SELECT l.lid, l.business_name, l.year, l.product_name, l.quantity,
         coalesce(bool_or(m.discount IS NOT NULL AND (m.per_quantity = 0 OR
                  (m.per_quantity <> 0 AND floor(l.quantity / m.per_quantity) * m.per_quantity > 0))), false)
           AS promoted
  FROM lines l LEFT JOIN promos m ON l.rid = m.rid AND l.product_name = m.product_name
  GROUP BY l.lid, l.business_name, l.year, l.product_name, l.quantity),
totals AS (
  SELECT business_name, product_name, year,
         count(*) FILTER (WHERE promoted) AS promoted_lines,
         CAST(coalesce(sum(quantity) FILTER (WHERE promoted), 0) AS DECIMAL(38,3)) AS promoted_units,
         count(*) FILTER (WHERE NOT promoted) AS regular_lines,
         CAST(coalesce(sum(quantity) FILTER (WHERE NOT promoted), 0) AS DECIMAL(38,3)) AS regular_units
  FROM flags GROUP BY ALL)
SELECT *, CASE WHEN promoted_lines > 0 AND regular_lines > 0 AND regular_units <> 0
               THEN (CAST(promoted_units AS DOUBLE) / promoted_lines) / (CAST(regular_units AS DOUBLE) / regular_lines)
          END AS quantity_lift
FROM totals
