-- One row per payment element.
SELECT Reference AS receipt_ref, p.Method AS payment_method, p.Amount AS payment_amount
FROM receipt_docs, unnest(Payments) AS t(p)
