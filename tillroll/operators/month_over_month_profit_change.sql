-- uses: business_monthly_profits
-- Profit against the immediately preceding calendar month.
WITH m AS (
  SELECT *, year * 12 + month - 1 AS idx FROM business_monthly_profits
  WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT a.business_abn, a.business_name, a.year, a.month, a.total_monthly_profit,
       b.total_monthly_profit AS prev_month_profit,
       CAST(a.total_monthly_profit - b.total_monthly_profit AS DECIMAL(38,2)) AS profit_change
FROM m a LEFT JOIN m b
  ON a.business_abn IS NOT DISTINCT FROM b.business_abn
 AND a.business_name IS NOT DISTINCT FROM b.business_name
 AND b.idx = a.idx - 1
