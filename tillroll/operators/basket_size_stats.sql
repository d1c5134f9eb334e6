WITH r AS (
  SELECT Business.ABN AS business_abn, Business.Name AS business_name,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d,
         coalesce(len(Products), 0) AS lines,
         coalesce((SELECT sum(p.Quantity) FROM unnest(Products) AS t(p)), 0) AS items
  FROM receipt_docs WHERE Date IS NOT NULL)
SELECT business_abn, business_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS num_receipts, avg(CAST(lines AS DOUBLE)) AS avg_lines,
       CAST(sum(items) AS DOUBLE) / count(*) AS avg_items, CAST(max(lines) AS INTEGER) AS max_lines
FROM r GROUP BY ALL
