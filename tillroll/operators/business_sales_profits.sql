-- uses: business_sales, sale_profits
-- Receipt-level profit fact.
SELECT s.business_abn, s.business_name, s.receipt_date, s.year, s.month, s.month_name,
       s.receipt_ref, s.receipt_total, s.gst, p.total_cost, p.total_price,
       p.total_price_after_discount, p.total_profit
FROM business_sales s JOIN sale_profits p ON s.receipt_ref = p.receipt_ref
