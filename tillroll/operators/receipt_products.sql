-- One row per product line element.
SELECT Reference AS receipt_ref, p.Name AS product_name, p.Cost AS product_cost,
       p.Price AS product_price, p.Quantity AS product_quantity
FROM receipt_docs, unnest(Products) AS t(p)
