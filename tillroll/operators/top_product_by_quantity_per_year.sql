-- uses: _dated_lines
WITH totals AS (
  SELECT business_name, year, product_name,
         CAST(sum(product_quantity) AS DECIMAL(38,3)) AS total_quantity
  FROM _dated_lines GROUP BY business_name, year, product_name),
best AS (
  SELECT *, max(total_quantity) OVER (PARTITION BY business_name, year) AS top FROM totals)
SELECT business_name, year, product_name, total_quantity FROM best WHERE total_quantity = top
