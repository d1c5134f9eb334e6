WITH lines AS (
  SELECT Business.Name AS business_name, p.Name AS product_name,
         CAST(year(coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))) AS INTEGER) AS year,
         p.Cost AS cost, p.Price AS price
  FROM receipt_docs, unnest(Products) AS t(p) WHERE Date IS NOT NULL),
yearly AS (
  SELECT business_name, product_name, year,
         CAST(sum(cost) AS DOUBLE) / count(cost) AS avg_unit_cost,
         CAST(sum(price) AS DOUBLE) / count(price) AS avg_unit_price
  FROM lines GROUP BY business_name, product_name, year)
SELECT a.business_name, a.product_name, a.year, a.avg_unit_cost, a.avg_unit_price,
       a.avg_unit_price - a.avg_unit_cost AS avg_unit_margin,
       b.avg_unit_price AS prev_avg_unit_price,
       CASE WHEN b.avg_unit_price <> 0 THEN (a.avg_unit_price / b.avg_unit_price - 1) * 100 END AS price_change_pct
FROM yearly a LEFT JOIN yearly b
  ON a.business_name IS NOT DISTINCT FROM b.business_name
 AND a.product_name IS NOT DISTINCT FROM b.product_name
 AND b.year = a.year - 1
