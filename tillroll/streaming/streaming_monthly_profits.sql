-- Each dated row with product lines priced on its own, rounded, summed per month.
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, Business.ABN AS business_abn, Business.Name AS business_name,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d,
         Products, Promotions
  FROM receipt_docs WHERE Date IS NOT NULL AND len(Products) > 0),
lines AS (SELECT rid, p.Name AS product_name, p.Cost AS cost, p.Price AS price, p.Quantity AS quantity
          FROM docs, unnest(Products) AS t(p)),
promos AS (SELECT rid, q.Product AS product_name, q.Discount AS discount, q.Per_Quantity AS per_quantity
           FROM docs, unnest(Promotions) AS t(q)),
priced AS (
  SELECT l.rid, CAST(l.cost AS DECIMAL(38,9)) * l.quantity AS total_cost,
         CAST(l.price AS DECIMAL(38,9)) * l.quantity AS total_price, m.discount, m.per_quantity,
         CASE WHEN m.per_quantity <> 0 THEN floor(l.quantity / m.per_quantity) * m.per_quantity END AS q
  FROM lines l LEFT JOIN promos m ON l.rid = m.rid AND l.product_name = m.product_name),
row_profit AS (
  SELECT rid, round(sum(CASE WHEN discount IS NOT NULL AND (per_quantity = 0 OR q > 0)
                             THEN total_price * (CAST(1 AS DECIMAL(1,0)) - discount)
                             ELSE total_price END - total_cost), 2) AS profit
  FROM priced GROUP BY rid)
SELECT d.business_abn, d.business_name, CAST(year(d.d) AS INTEGER) AS year,
       CAST(month(d.d) AS INTEGER) AS month,
       CAST(sum(r.profit) AS DECIMAL(38,2)) AS total_monthly_profit, count(*) AS num_of_sales
FROM docs d JOIN row_profit r ON d.rid = r.rid
GROUP BY ALL
