-- Cashier of each receipt row.
SELECT Reference AS receipt_ref, Cashier AS cashier_name
FROM receipt_docs
