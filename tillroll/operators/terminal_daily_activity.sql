WITH r AS (
  SELECT Business.ABN AS business_abn, Terminal AS terminal_num, Total, Sequence,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS sale_date
  FROM receipt_docs WHERE Date IS NOT NULL)
SELECT business_abn, terminal_num, sale_date, count(*) AS num_receipts,
       CAST(sum(Total) AS DECIMAL(38,2)) AS total_sales, min(Sequence) AS first_sequence,
       max(Sequence) AS last_sequence
FROM r GROUP BY ALL
