-- Spend of loyalty customers in their first twelve months, by first-purchase month.
WITH r AS (
  SELECT Business.Name AS business_name, Customer.Name AS customer_name, Total AS amount,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs
  WHERE Customer IS NOT NULL AND Business IS NOT NULL AND Total > 0 AND Date IS NOT NULL),
firsts AS (SELECT business_name, customer_name, min(d) AS first_date FROM r GROUP BY ALL),
per_customer AS (
  SELECT f.business_name, f.customer_name, f.first_date, sum(r.amount) AS spend
  FROM firsts f JOIN r
    ON r.business_name IS NOT DISTINCT FROM f.business_name
   AND r.customer_name IS NOT DISTINCT FROM f.customer_name
   AND r.d < f.first_date + INTERVAL 12 MONTH
  GROUP BY ALL),
cohorts AS (
  SELECT business_name, date_trunc('month', first_date)::DATE AS cohort_month,
         count(*) AS num_customers, CAST(sum(spend) AS DECIMAL(38,2)) AS window_spend,
         max(first_date) AS last_first_date
  FROM per_customer GROUP BY ALL),
latest AS (
  SELECT Business.Name AS business_name,
         max(coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE) AS latest_sale
  FROM receipt_docs WHERE Business IS NOT NULL AND Date IS NOT NULL GROUP BY ALL)
SELECT c.business_name, c.cohort_month, c.num_customers, c.window_spend,
       CAST(c.window_spend AS DOUBLE) / c.num_customers AS avg_window_spend,
       CAST(c.last_first_date + INTERVAL 12 MONTH AS DATE) <= l.latest_sale AS complete
FROM cohorts c JOIN latest l ON c.business_name IS NOT DISTINCT FROM l.business_name
