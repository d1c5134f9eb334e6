WITH r AS (
  SELECT Business.ABN AS business_abn, Business.Name AS business_name, Customer,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs WHERE Date IS NOT NULL)
SELECT business_abn, business_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS num_receipts, count(*) FILTER (WHERE Customer IS NULL) AS num_anonymous,
       CAST(count(*) FILTER (WHERE Customer IS NULL) AS DOUBLE) / count(*) AS anonymous_share
FROM r GROUP BY ALL
