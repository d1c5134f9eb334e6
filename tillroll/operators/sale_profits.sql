-- uses: line_profits
-- Sums of priced lines per Reference, rounded to cents after summing.
SELECT receipt_ref,
       CAST(round(sum(total_cost), 2) AS DECIMAL(38,2)) AS total_cost,
       CAST(round(sum(total_price), 2) AS DECIMAL(38,2)) AS total_price,
       CAST(round(sum(price_after_discount), 2) AS DECIMAL(38,2)) AS total_price_after_discount,
       CAST(round(sum(profit), 2) AS DECIMAL(38,2)) AS total_profit
FROM line_profits
GROUP BY receipt_ref
