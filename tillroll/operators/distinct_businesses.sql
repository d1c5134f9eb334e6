-- uses: business_monthly_profits
SELECT DISTINCT business_name FROM business_monthly_profits
