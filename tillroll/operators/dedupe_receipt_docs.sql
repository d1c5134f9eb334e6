SELECT DISTINCT * FROM receipt_docs
