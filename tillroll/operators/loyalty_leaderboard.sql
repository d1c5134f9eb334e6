-- uses: top_customers_by_spend
-- The spend leaderboard of every business.
SELECT business_name, customer_name, ranking, CAST(amount_spent AS DECIMAL(38,2)) AS value
FROM top_customers_by_spend
