-- uses: business_customers_summary
SELECT business_name,
       count(*) FILTER (WHERE num_purchases > 1) AS repeat_customers,
       CAST(coalesce(sum(amount_spent) FILTER (WHERE num_purchases > 1), 0) AS DECIMAL(38,2)) AS repeat_spend,
       count(*) FILTER (WHERE num_purchases = 1) AS one_off_customers,
       CAST(coalesce(sum(amount_spent) FILTER (WHERE num_purchases = 1), 0) AS DECIMAL(38,2)) AS one_off_spend
FROM business_customers_summary
GROUP BY business_name
