-- uses: annual_turnover_supplied
SELECT business_name, round_even(avg(annual_turnover_rate), 2) AS avg_turnover_rate,
       median(annual_turnover_rate) AS median_turnover_rate
FROM annual_turnover_supplied GROUP BY business_name
