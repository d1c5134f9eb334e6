-- uses: business_employees
SELECT business_name, cashier_name, min(make_date(year, month, 1)) AS first_month,
       max(make_date(year, month, 1)) AS last_month,
       count(DISTINCT make_date(year, month, 1)) AS active_months
FROM business_employees
WHERE year IS NOT NULL AND month IS NOT NULL AND cashier_name IS NOT NULL
GROUP BY business_name, cashier_name
