-- uses: _trading_months
WITH active AS (SELECT DISTINCT business_name, cashier_name, year, month, pos FROM _trading_months
                WHERE cashier_name IS NOT NULL)
SELECT a.business_name, a.cashier_name, a.year, a.month,
       CAST(CASE WHEN a.month < 7 THEN a.year - 1 ELSE a.year END AS INTEGER) AS fiscal_year
FROM active a
WHERE a.pos > 1
  AND NOT EXISTS (SELECT 1 FROM active p
                  WHERE p.business_name IS NOT DISTINCT FROM a.business_name
                    AND p.cashier_name = a.cashier_name AND p.pos = a.pos - 1)
