-- uses: business_employees
-- The table read by default, in its default order.
SELECT business_name, year, month, month_name, cashier_name FROM business_employees
ORDER BY business_name NULLS LAST, year NULLS LAST, month NULLS LAST, cashier_name NULLS LAST
