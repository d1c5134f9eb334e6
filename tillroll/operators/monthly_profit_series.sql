-- uses: business_monthly_profits
-- Monthly profit with an unpadded month-year label, in chronological order.
SELECT *, concat_ws('', CAST(month AS VARCHAR), '-', CAST(year AS VARCHAR)) AS month_year
FROM business_monthly_profits
ORDER BY business_name NULLS LAST, year NULLS LAST, month NULLS LAST
