WITH p AS (
  SELECT Business.ABN AS business_abn, Business.Name AS business_name, count(*) AS num_receipts
  FROM receipt_docs WHERE Business.ABN IS NOT NULL AND Business.Name IS NOT NULL GROUP BY ALL),
c AS (
  SELECT *, count(*) OVER (PARTITION BY business_abn) AS abn_names,
         count(*) OVER (PARTITION BY business_name) AS name_abns
  FROM p)
SELECT * FROM c WHERE abn_names > 1 OR name_abns > 1
