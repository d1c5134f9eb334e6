-- uses: business_customers_summary
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY business_name
           ORDER BY num_purchases DESC, amount_spent DESC, customer_name ASC NULLS LAST) AS INTEGER) AS ranking
  FROM business_customers_summary)
SELECT business_name, customer_name, num_purchases,
       CAST(round(amount_spent, 2) AS DECIMAL(38,2)) AS amount_spent, ranking
FROM ranked WHERE ranking <= 10
