-- Distinct business, month and cashier over header, business and cashier rows
-- joined on their Reference.
WITH h AS (
  SELECT Reference AS receipt_ref,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs),
b AS (SELECT Reference AS receipt_ref, Business.Name AS business_name FROM receipt_docs),
c AS (SELECT Reference AS receipt_ref, Cashier AS cashier_name FROM receipt_docs)
SELECT DISTINCT b.business_name, CAST(year(h.d) AS INTEGER) AS year, CAST(month(h.d) AS INTEGER) AS month,
       strftime(h.d, '%B') AS month_name, c.cashier_name
FROM h JOIN b ON h.receipt_ref = b.receipt_ref JOIN c ON h.receipt_ref = c.receipt_ref
