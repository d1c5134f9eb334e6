-- uses: business_employees
-- Trading months of each business numbered in order, and active cashier-months.
SELECT business_name, cashier_name, year, month, year * 12 + month - 1 AS idx,
       dense_rank() OVER (PARTITION BY business_name ORDER BY year * 12 + month - 1) AS pos
FROM business_employees WHERE year IS NOT NULL AND month IS NOT NULL
