-- Each header row x each business row x each product line of the same Reference.
WITH h AS (
  SELECT Reference AS receipt_ref,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS receipt_date
  FROM receipt_docs),
b AS (SELECT Reference AS receipt_ref, Business.Name AS business_name FROM receipt_docs),
l AS (
  SELECT Reference AS receipt_ref, p.Name AS product_name, p.Cost AS product_cost,
         p.Price AS product_price, p.Quantity AS product_quantity
  FROM receipt_docs, unnest(Products) AS t(p))
SELECT h.receipt_ref, b.business_name, h.receipt_date,
       CAST(month(h.receipt_date) AS INTEGER) AS month,
       CAST(year(h.receipt_date) AS INTEGER) AS year,
       concat_ws('', CAST(month(h.receipt_date) AS VARCHAR), '-', CAST(year(h.receipt_date) AS VARCHAR)) AS month_year,
       l.product_name, l.product_cost, l.product_price, l.product_quantity
FROM h JOIN b ON h.receipt_ref = b.receipt_ref JOIN l ON h.receipt_ref = l.receipt_ref
