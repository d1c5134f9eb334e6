WITH v AS (
  SELECT Reference, count(DISTINCT (Reference, Sequence, Date, Business, Cashier, Terminal, Customer,
                                    Products, Promotions, Payments, GST, Total)) AS num_versions
  FROM receipt_docs GROUP BY Reference)
SELECT d.Reference AS reference, count(*) AS num_rows, any_value(v.num_versions) AS num_versions,
       count(DISTINCT source_file) AS num_files, min(arrived_at) AS first_arrived,
       max(arrived_at) AS last_arrived
FROM receipt_docs d JOIN v ON d.Reference = v.Reference
GROUP BY d.Reference HAVING count(*) >= 2
