-- uses: annual_headcounts
WITH s AS (SELECT DISTINCT business_name, year_period, CAST(num_employee_left AS BIGINT) AS num_employee_left
           FROM leaver_counts)
SELECT h.*, s.num_employee_left
FROM annual_headcounts h LEFT JOIN s
  ON h.business_name = s.business_name AND h.year_period = s.year_period
