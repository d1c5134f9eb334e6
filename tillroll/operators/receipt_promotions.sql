-- One row per promotion element.
SELECT Reference AS receipt_ref, q.Product AS product_name, q.Discount AS discount,
       q.Per_Quantity AS per_quantity
FROM receipt_docs, unnest(Promotions) AS t(q)
