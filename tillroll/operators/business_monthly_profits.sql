-- uses: business_sales_profits
-- Profit and number of sales per business per calendar month.
SELECT business_abn, business_name, year, month, month_name,
       CAST(sum(total_profit) AS DECIMAL(38,2)) AS total_monthly_profit,
       count(*) AS num_of_sales
FROM business_sales_profits
GROUP BY business_abn, business_name, year, month, month_name
