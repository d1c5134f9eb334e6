-- Identified customers' receipts with a positive total.
SELECT Reference AS receipt_ref, Customer.Name AS customer_name, Business.Name AS business_name,
       Total AS amount_spent
FROM receipt_docs
WHERE Customer IS NOT NULL AND Business IS NOT NULL AND Total > 0
