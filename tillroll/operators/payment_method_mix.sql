WITH p AS (
  SELECT Business.ABN AS business_abn,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d,
         regexp_replace(x.Method, '^\s+|\s+$', '', 'g') AS m, x.Amount
  FROM receipt_docs, unnest(Payments) AS t(x) WHERE Date IS NOT NULL)
SELECT business_abn, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CASE lower(m) WHEN 'eftpos' THEN 'EFTPOS' WHEN 'cash' THEN 'Cash'
                     WHEN 'credit card' THEN 'Credit Card' WHEN 'debit card' THEN 'Debit Card'
                     WHEN 'bpay' THEN 'BPAY' WHEN 'gift card' THEN 'Gift Card' ELSE m END AS payment_method,
       count(*) AS num_payments, CAST(sum(Amount) AS DECIMAL(38,2)) AS amount
FROM p GROUP BY ALL
