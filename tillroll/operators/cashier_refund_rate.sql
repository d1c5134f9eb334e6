WITH r AS (
  SELECT Business.Name AS business_name, Cashier AS cashier_name, Total,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs WHERE Date IS NOT NULL)
SELECT business_name, cashier_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS num_receipts, count(*) FILTER (WHERE Total < 0) AS num_refunds,
       CAST(coalesce(sum(Total) FILTER (WHERE Total < 0), 0) AS DECIMAL(38,2)) AS refund_amount,
       count(*) FILTER (WHERE Total = 0) AS num_zero,
       CAST(count(*) FILTER (WHERE Total < 0) AS DOUBLE) / count(*) AS refund_rate,
       CAST(count(*) FILTER (WHERE Total = 0) AS DOUBLE) / count(*) AS zero_rate
FROM r GROUP BY ALL
