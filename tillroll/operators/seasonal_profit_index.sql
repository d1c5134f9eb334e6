-- uses: business_monthly_profits
-- Mean profit of each calendar month over the mean of all the business's months.
WITH m AS (
  SELECT * FROM business_monthly_profits
  WHERE year IS NOT NULL AND month IS NOT NULL AND total_monthly_profit IS NOT NULL),
per_month AS (
  SELECT business_abn, business_name, month, sum(total_monthly_profit) AS s, count(*) AS n
  FROM m GROUP BY business_abn, business_name, month),
overall AS (
  SELECT business_abn, business_name, CAST(sum(s) AS DOUBLE) / sum(n) AS mean
  FROM per_month GROUP BY business_abn, business_name)
SELECT p.business_abn, p.business_name, p.month,
       CAST(p.s AS DOUBLE) / p.n AS avg_month_profit,
       CASE WHEN o.mean <> 0 THEN (CAST(p.s AS DOUBLE) / p.n) / o.mean END AS seasonal_index
FROM per_month p JOIN overall o
  ON p.business_abn IS NOT DISTINCT FROM o.business_abn
 AND p.business_name IS NOT DISTINCT FROM o.business_name
