-- uses: annual_headcounts, employee_departures
WITH d AS (SELECT business_name, fiscal_year, count(*) AS n FROM employee_departures GROUP BY ALL)
SELECT h.*, coalesce(d.n, 0) AS num_employee_left
FROM annual_headcounts h LEFT JOIN d
  ON h.business_name IS NOT DISTINCT FROM d.business_name AND h.fiscal_year = d.fiscal_year
