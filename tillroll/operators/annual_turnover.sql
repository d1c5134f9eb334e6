-- uses: annual_leavers
SELECT *, CASE WHEN annual_avg_employee <> 0 THEN num_employee_left / annual_avg_employee * 100 END
         AS annual_turnover_rate
FROM annual_leavers
