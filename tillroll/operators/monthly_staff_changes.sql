-- uses: business_employee_stats, employee_joiners, employee_departures
WITH j AS (SELECT business_name, year, month, count(*) AS n FROM employee_joiners GROUP BY ALL),
l AS (SELECT business_name, year, month, count(*) AS n FROM employee_departures GROUP BY ALL)
SELECT s.business_name, s.year, s.month, s.num_employees,
       coalesce(j.n, 0) AS joiners, coalesce(l.n, 0) AS leavers
FROM business_employee_stats s
LEFT JOIN j ON s.business_name IS NOT DISTINCT FROM j.business_name AND s.year = j.year AND s.month = j.month
LEFT JOIN l ON s.business_name IS NOT DISTINCT FROM l.business_name AND s.year = l.year AND s.month = l.month
WHERE s.year IS NOT NULL AND s.month IS NOT NULL
