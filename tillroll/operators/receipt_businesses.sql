-- Business of each receipt row.
SELECT Reference AS receipt_ref, Business.ABN AS business_abn, Business.Name AS business_name
FROM receipt_docs
