-- Rows that arrived before midnight UTC of their sale date plus three days, per ABN and day.
WITH r AS (
  SELECT Business.ABN AS business_abn, Total, arrived_at,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS sale_date
  FROM receipt_docs WHERE Date IS NOT NULL)
SELECT business_abn, sale_date, count(*) AS num_receipts, CAST(sum(Total) AS DECIMAL(38,2)) AS total_sales
FROM r
WHERE arrived_at < CAST(sale_date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 3 DAY
GROUP BY ALL
