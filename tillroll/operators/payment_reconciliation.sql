WITH r AS (
  SELECT Reference, source_file, Total,
         coalesce((SELECT sum(p.Amount) FROM unnest(Payments) AS t(p)), 0) AS paid,
         CAST(coalesce(len(Payments), 0) AS INTEGER) AS num_payments
  FROM receipt_docs WHERE Total IS NOT NULL)
SELECT Reference AS receipt_ref, source_file, Total AS total, CAST(paid AS DECIMAL(38,2)) AS paid,
       CAST(paid - Total AS DECIMAL(38,2)) AS difference, num_payments
FROM r WHERE paid <> Total
