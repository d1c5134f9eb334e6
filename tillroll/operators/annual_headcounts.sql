-- uses: fiscal_periods
SELECT business_name, fiscal_year, 'July ' || fiscal_year || ' - June ' || (fiscal_year + 1) AS year_period,
       max(num_employees) FILTER (WHERE month = 7) AS opening_employees,
       max(num_employees) FILTER (WHERE month = 6) AS closing_employees,
       (max(num_employees) FILTER (WHERE month = 7) + max(num_employees) FILTER (WHERE month = 6)) / 2.0
         AS annual_avg_employee
FROM fiscal_periods GROUP BY business_name, fiscal_year
