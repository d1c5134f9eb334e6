WITH r AS (
  SELECT Business.ABN AS business_abn, Total, arrived_at,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs WHERE Date IS NOT NULL),
l AS (
  SELECT *, CAST(floor((epoch_us(arrived_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000.0) AS INTEGER)
            AS lateness_days
  FROM r)
SELECT business_abn, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS num_receipts, count(*) FILTER (WHERE lateness_days >= 7) AS num_late,
       CAST(coalesce(sum(Total) FILTER (WHERE lateness_days >= 7), 0) AS DECIMAL(38,2)) AS late_total,
       max(lateness_days) AS max_lateness_days
FROM l GROUP BY ALL
