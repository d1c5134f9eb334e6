WITH r AS (
  SELECT Business.ABN AS business_abn, Total, GST,
         round(CAST(Total AS DECIMAL(38,10)) / 11, 2) AS expected,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs WHERE Date IS NOT NULL AND Total IS NOT NULL)
SELECT business_abn, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(Total) AS DECIMAL(38,2)) AS total_sales,
       CAST(coalesce(sum(GST), 0) AS DECIMAL(38,2)) AS gst_collected,
       CAST(sum(expected) AS DECIMAL(38,2)) AS gst_expected,
       count(*) FILTER (WHERE GST IS NULL OR GST <> expected) AS num_mismatched
FROM r GROUP BY ALL
