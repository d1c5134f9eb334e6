-- The latest arrival of each Reference, then the greatest file name.
SELECT * FROM receipt_docs
QUALIFY row_number() OVER (PARTITION BY Reference ORDER BY arrived_at DESC, source_file DESC) = 1
