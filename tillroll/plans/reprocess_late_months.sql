-- uses: business_sales_profits, business_monthly_profits
-- Monthly profit rows of the business months fed by rows arrived since the cutoff.
WITH late AS (
  SELECT DISTINCT Reference FROM receipt_docs WHERE arrived_at >= TIMESTAMPTZ '2036-06-01 00:00:00+00'),
touched AS (
  SELECT DISTINCT business_abn, business_name, year, month FROM business_sales_profits
  WHERE receipt_ref IN (SELECT Reference FROM late))
SELECT m.* FROM business_monthly_profits m
WHERE EXISTS (SELECT 1 FROM touched t
              WHERE t.business_abn IS NOT DISTINCT FROM m.business_abn
                AND t.business_name IS NOT DISTINCT FROM m.business_name
                AND t.year IS NOT DISTINCT FROM m.year AND t.month IS NOT DISTINCT FROM m.month)
