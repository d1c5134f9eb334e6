-- uses: business_monthly_profits
-- Months whose profit equals the business's best month.
WITH m AS (
  SELECT * FROM business_monthly_profits
  WHERE year IS NOT NULL AND month IS NOT NULL AND total_monthly_profit IS NOT NULL),
best AS (
  SELECT m.*, max(total_monthly_profit) OVER (PARTITION BY business_abn, business_name) AS top
  FROM m)
SELECT business_abn, business_name, year, month, month_name, total_monthly_profit
FROM best WHERE total_monthly_profit = top
