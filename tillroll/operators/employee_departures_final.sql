-- uses: _trading_months
WITH last AS (SELECT business_name, max(pos) AS last_pos FROM _trading_months GROUP BY business_name),
final AS (SELECT business_name, cashier_name, max(pos) AS pos FROM _trading_months
          WHERE cashier_name IS NOT NULL GROUP BY business_name, cashier_name),
months AS (SELECT DISTINCT business_name, pos, year, month FROM _trading_months)
SELECT f.business_name, f.cashier_name, m.year, m.month,
       CAST(CASE WHEN m.month < 7 THEN m.year - 1 ELSE m.year END AS INTEGER) AS fiscal_year,
       'July ' || CASE WHEN m.month < 7 THEN m.year - 1 ELSE m.year END || ' - June '
               || CASE WHEN m.month < 7 THEN m.year ELSE m.year + 1 END AS year_period
FROM final f
JOIN last l ON f.business_name IS NOT DISTINCT FROM l.business_name
JOIN months m ON f.business_name IS NOT DISTINCT FROM m.business_name AND f.pos = m.pos
WHERE f.pos < l.last_pos
