WITH r AS (
  SELECT Business.Name AS business_name, Cashier AS cashier_name, Total,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs WHERE Date IS NOT NULL)
SELECT business_name, cashier_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS num_receipts, CAST(sum(Total) AS DECIMAL(38,2)) AS total_sales
FROM r GROUP BY ALL
