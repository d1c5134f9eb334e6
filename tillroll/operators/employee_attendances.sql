-- uses: business_employees
SELECT business_name, year, month, month_name,
       CASE WHEN count(cashier_name) > 0
            THEN array_to_string(list_sort(list_distinct(list(cashier_name))), ', ') END AS unique_employees
FROM business_employees GROUP BY business_name, year, month, month_name
