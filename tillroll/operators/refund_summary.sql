WITH r AS (
  SELECT Business.ABN AS business_abn, Business.Name AS business_name, Total,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs WHERE Date IS NOT NULL AND Total IS NOT NULL)
SELECT business_abn, business_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) FILTER (WHERE Total < 0) AS num_refunds,
       CAST(coalesce(sum(Total) FILTER (WHERE Total < 0), 0) AS DECIMAL(38,2)) AS refund_amount,
       count(*) FILTER (WHERE Total = 0) AS num_zero
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE Total <= 0) > 0
