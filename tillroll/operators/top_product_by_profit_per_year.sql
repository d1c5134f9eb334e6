-- uses: _dated_lines
WITH totals AS (
  SELECT business_name, year, product_name, CAST(sum(profit) AS DECIMAL(38,9)) AS total_profit
  FROM _dated_lines GROUP BY business_name, year, product_name),
best AS (
  SELECT *, max(total_profit) OVER (PARTITION BY business_name, year) AS top FROM totals)
SELECT business_name, year, product_name, total_profit FROM best WHERE total_profit = top
