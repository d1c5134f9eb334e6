-- uses: business_monthly_profits
SELECT business_abn, business_name, year,
       CAST(sum(total_monthly_profit) AS DECIMAL(38,2)) AS total_yearly_profit,
       CAST(sum(num_of_sales) AS BIGINT) AS num_of_sales
FROM business_monthly_profits
GROUP BY business_abn, business_name, year
