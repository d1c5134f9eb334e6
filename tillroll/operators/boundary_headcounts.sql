-- uses: business_employee_stats
SELECT *, concat_ws('', CAST(month AS VARCHAR), '-', CAST(year AS VARCHAR)) AS month_year
FROM business_employee_stats WHERE month IN (6, 7)
