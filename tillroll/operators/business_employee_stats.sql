-- uses: business_employees
SELECT business_name, year, month, month_name, count(cashier_name) AS num_employees
FROM business_employees GROUP BY business_name, year, month, month_name
