WITH lines AS (
  SELECT Business.ABN AS business_abn, p.Name AS product_name,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d,
         p.Cost AS cost, p.Price AS price
  FROM receipt_docs, unnest(Products) AS t(p) WHERE Date IS NOT NULL)
SELECT business_abn, product_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS num_lines, min(price) AS min_price, max(price) AS max_price,
       min(cost) AS min_cost, max(cost) AS max_cost
FROM lines GROUP BY ALL
