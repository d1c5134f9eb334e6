-- uses: receipts, receipt_businesses, receipt_cashiers, receipt_customers, receipt_payments, receipt_products, receipt_promotions, business_sales, sale_profits, business_sales_profits, business_monthly_profits, product_promotion_terms, sales_details, business_customers, business_customers_summary, top_customers_by_spend, top_customers_by_purchases, business_employees, business_employee_stats, employee_attendances
-- Row counts of the staging table and the twenty derived tables.
SELECT 'stg_receipts' AS table_name, count(*) AS num_rows FROM receipt_docs
UNION ALL SELECT 'receipts', count(*) FROM receipts
UNION ALL SELECT 'receipt_businesses', count(*) FROM receipt_businesses
UNION ALL SELECT 'receipt_cashiers', count(*) FROM receipt_cashiers
UNION ALL SELECT 'receipt_customers', count(*) FROM receipt_customers
UNION ALL SELECT 'receipt_payments', count(*) FROM receipt_payments
UNION ALL SELECT 'receipt_products', count(*) FROM receipt_products
UNION ALL SELECT 'receipt_promotions', count(*) FROM receipt_promotions
UNION ALL SELECT 'business_sales', count(*) FROM business_sales
UNION ALL SELECT 'sale_profits', count(*) FROM sale_profits
UNION ALL SELECT 'business_sales_profits', count(*) FROM business_sales_profits
UNION ALL SELECT 'business_monthly_profits', count(*) FROM business_monthly_profits
UNION ALL SELECT 'product_promotion_terms', count(*) FROM product_promotion_terms
UNION ALL SELECT 'sales_details', count(*) FROM sales_details
UNION ALL SELECT 'business_customers', count(*) FROM business_customers
UNION ALL SELECT 'business_customers_summary', count(*) FROM business_customers_summary
UNION ALL SELECT 'top_customers_by_spend', count(*) FROM top_customers_by_spend
UNION ALL SELECT 'top_customers_by_purchases', count(*) FROM top_customers_by_purchases
UNION ALL SELECT 'business_employees', count(*) FROM business_employees
UNION ALL SELECT 'business_employee_stats', count(*) FROM business_employee_stats
UNION ALL SELECT 'employee_attendances', count(*) FROM employee_attendances
