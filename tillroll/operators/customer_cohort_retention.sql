WITH r AS (
  SELECT Business.Name AS business_name, Customer.Name AS customer_name,
         date_trunc('month', coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d')))::DATE AS m
  FROM receipt_docs
  WHERE Customer IS NOT NULL AND Business IS NOT NULL AND Total > 0 AND Date IS NOT NULL),
active AS (SELECT DISTINCT business_name, customer_name, m FROM r),
cohort AS (
  SELECT business_name, customer_name, min(m) AS cohort_month FROM active
  GROUP BY business_name, customer_name),
sized AS (
  SELECT business_name, cohort_month, count(*) AS cohort_size FROM cohort
  GROUP BY business_name, cohort_month),
activity AS (
  SELECT c.business_name, c.cohort_month,
         CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM active a JOIN cohort c
    ON a.business_name IS NOT DISTINCT FROM c.business_name
   AND a.customer_name IS NOT DISTINCT FROM c.customer_name
  GROUP BY ALL)
SELECT a.business_name, a.cohort_month, a.months_since, a.active_customers, s.cohort_size
FROM activity a JOIN sized s
  ON a.business_name IS NOT DISTINCT FROM s.business_name AND a.cohort_month = s.cohort_month
