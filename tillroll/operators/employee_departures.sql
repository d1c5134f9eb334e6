-- uses: _trading_months
WITH last AS (SELECT business_name, max(pos) AS last_pos FROM _trading_months GROUP BY business_name),
active AS (SELECT DISTINCT business_name, cashier_name, year, month, pos FROM _trading_months
           WHERE cashier_name IS NOT NULL)
SELECT a.business_name, a.cashier_name, a.year, a.month,
       CAST(CASE WHEN a.month < 7 THEN a.year - 1 ELSE a.year END AS INTEGER) AS fiscal_year,
       'July ' || CASE WHEN a.month < 7 THEN a.year - 1 ELSE a.year END || ' - June '
               || CASE WHEN a.month < 7 THEN a.year ELSE a.year + 1 END AS year_period
FROM active a JOIN last l ON a.business_name IS NOT DISTINCT FROM l.business_name
WHERE a.pos < l.last_pos
  AND NOT EXISTS (SELECT 1 FROM active n
                  WHERE n.business_name IS NOT DISTINCT FROM a.business_name
                    AND n.cashier_name = a.cashier_name AND n.pos = a.pos + 1)
