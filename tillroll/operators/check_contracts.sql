-- Null counts of every normalised column declared never null.
WITH h AS (
  SELECT Reference, Sequence, GST, Terminal, Total, Business, Cashier,
         coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS d
  FROM receipt_docs),
pay AS (SELECT Reference, p.Method, p.Amount FROM receipt_docs, unnest(Payments) AS t(p)),
prod AS (SELECT Reference, p.Name, p.Cost, p.Price, p.Quantity FROM receipt_docs, unnest(Products) AS t(p)),
promo AS (SELECT Reference, q.Product, q.Discount, q.Per_Quantity FROM receipt_docs, unnest(Promotions) AS t(q))
SELECT 'receipts' AS table_name, 'receipt_ref' AS column_name, count(*) FILTER (WHERE Reference IS NULL) AS null_count FROM h
UNION ALL SELECT 'receipts', 'sequence_num', count(*) FILTER (WHERE Sequence IS NULL) FROM h
UNION ALL SELECT 'receipts', 'receipt_date', count(*) FILTER (WHERE d IS NULL) FROM h
UNION ALL SELECT 'receipts', 'gst', count(*) FILTER (WHERE GST IS NULL) FROM h
UNION ALL SELECT 'receipts', 'terminal_num', count(*) FILTER (WHERE Terminal IS NULL) FROM h
UNION ALL SELECT 'receipts', 'receipt_total', count(*) FILTER (WHERE Total IS NULL) FROM h
UNION ALL SELECT 'receipt_businesses', 'receipt_ref', count(*) FILTER (WHERE Reference IS NULL) FROM h
UNION ALL SELECT 'receipt_businesses', 'business_abn', count(*) FILTER (WHERE Business.ABN IS NULL) FROM h
UNION ALL SELECT 'receipt_businesses', 'business_name', count(*) FILTER (WHERE Business.Name IS NULL) FROM h
UNION ALL SELECT 'receipt_cashiers', 'receipt_ref', count(*) FILTER (WHERE Reference IS NULL) FROM h
UNION ALL SELECT 'receipt_cashiers', 'cashier_name', count(*) FILTER (WHERE Cashier IS NULL) FROM h
UNION ALL SELECT 'receipt_customers', 'receipt_ref', count(*) FILTER (WHERE Reference IS NULL) FROM h
UNION ALL SELECT 'receipt_payments', 'receipt_ref', count(*) FILTER (WHERE Reference IS NULL) FROM pay
UNION ALL SELECT 'receipt_payments', 'payment_method', count(*) FILTER (WHERE Method IS NULL) FROM pay
UNION ALL SELECT 'receipt_payments', 'payment_amount', count(*) FILTER (WHERE Amount IS NULL) FROM pay
UNION ALL SELECT 'receipt_products', 'receipt_ref', count(*) FILTER (WHERE Reference IS NULL) FROM prod
UNION ALL SELECT 'receipt_products', 'product_name', count(*) FILTER (WHERE Name IS NULL) FROM prod
UNION ALL SELECT 'receipt_products', 'product_cost', count(*) FILTER (WHERE Cost IS NULL) FROM prod
UNION ALL SELECT 'receipt_products', 'product_price', count(*) FILTER (WHERE Price IS NULL) FROM prod
UNION ALL SELECT 'receipt_products', 'product_quantity', count(*) FILTER (WHERE Quantity IS NULL) FROM prod
UNION ALL SELECT 'receipt_promotions', 'receipt_ref', count(*) FILTER (WHERE Reference IS NULL) FROM promo
UNION ALL SELECT 'receipt_promotions', 'product_name', count(*) FILTER (WHERE Product IS NULL) FROM promo
UNION ALL SELECT 'receipt_promotions', 'discount', count(*) FILTER (WHERE Discount IS NULL) FROM promo
UNION ALL SELECT 'receipt_promotions', 'per_quantity', count(*) FILTER (WHERE Per_Quantity IS NULL) FROM promo
