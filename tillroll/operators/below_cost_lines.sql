-- uses: _dated_lines
SELECT receipt_ref, business_name, product_name, product_quantity,
       CAST(total_cost AS DECIMAL(38,9)) AS total_cost, price_after_discount, profit
FROM _dated_lines WHERE profit < 0
