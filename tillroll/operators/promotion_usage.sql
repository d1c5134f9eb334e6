-- uses: _dated_lines
SELECT business_name, product_name, discount, per_quantity,
       count(*) AS matched_lines,
       count(*) FILTER (WHERE discounted) AS qualifying_lines,
       CAST(coalesce(sum(total_price - price_after_discount), 0) AS DECIMAL(38,9)) AS discount_given
FROM _dated_lines WHERE has_promotion
GROUP BY business_name, product_name, discount, per_quantity
