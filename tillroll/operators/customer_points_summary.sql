WITH r AS (
  SELECT Business.Name AS business_name, Customer.Name AS customer_name,
         Customer.Points_Earnt AS points,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs WHERE Customer IS NOT NULL AND Business IS NOT NULL)
SELECT business_name, customer_name, CAST(sum(points) AS BIGINT) AS total_points,
       count(*) AS num_receipts, min(d) AS first_date, max(d) AS last_date
FROM r GROUP BY business_name, customer_name
