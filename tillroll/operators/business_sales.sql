-- Every header row paired with every business row of the same Reference.
WITH h AS (
  SELECT Reference AS receipt_ref,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS receipt_date,
         Total AS receipt_total, GST AS gst
  FROM receipt_docs),
b AS (
  SELECT Reference AS receipt_ref, Business.ABN AS business_abn, Business.Name AS business_name
  FROM receipt_docs)
SELECT b.business_abn, b.business_name, h.receipt_ref, h.receipt_date, h.receipt_total, h.gst,
       CAST(year(h.receipt_date) AS INTEGER) AS year,
       CAST(month(h.receipt_date) AS INTEGER) AS month,
       strftime(h.receipt_date, '%B') AS month_name
FROM h JOIN b ON h.receipt_ref = b.receipt_ref
