-- Customer of each receipt row, anonymous rows kept with nulls.
SELECT Reference AS receipt_ref, Customer.Name AS customer_name,
       Customer.Points_Earnt AS customer_points
FROM receipt_docs
