-- uses: business_monthly_profits
-- Sum over the month and the two calendar months before it.
WITH m AS (
  SELECT *, year * 12 + month - 1 AS idx FROM business_monthly_profits
  WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT a.business_abn, a.business_name, a.year, a.month, a.total_monthly_profit,
       CAST(sum(b.total_monthly_profit) AS DECIMAL(38,2)) AS trailing_3m_profit
FROM m a JOIN m b
  ON a.business_abn IS NOT DISTINCT FROM b.business_abn
 AND a.business_name IS NOT DISTINCT FROM b.business_name
 AND b.idx BETWEEN a.idx - 2 AND a.idx
GROUP BY a.business_abn, a.business_name, a.year, a.month, a.total_monthly_profit
