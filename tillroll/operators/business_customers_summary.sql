-- uses: business_customers
SELECT business_name, customer_name, CAST(sum(amount_spent) AS DECIMAL(38,2)) AS amount_spent,
       count(*) AS num_purchases
FROM business_customers
GROUP BY business_name, customer_name
