-- uses: boundary_headcounts
WITH f AS (
  SELECT *, CAST(CASE WHEN month < 7 THEN year - 1 ELSE year END AS INTEGER) AS fiscal_year
  FROM boundary_headcounts)
SELECT *, CAST(fiscal_year - min(fiscal_year) OVER (PARTITION BY business_name) + 1 AS INTEGER) AS period,
       'July ' || fiscal_year || ' - June ' || (fiscal_year + 1) AS year_period
FROM f
