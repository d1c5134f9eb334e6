WITH s AS (SELECT DISTINCT Business.ABN AS business_abn, Sequence AS seq FROM receipt_docs
           WHERE Business.ABN IS NOT NULL AND Sequence IS NOT NULL),
n AS (SELECT business_abn, seq, lead(seq) OVER (PARTITION BY business_abn ORDER BY seq) AS nxt FROM s)
SELECT business_abn, seq AS after_sequence, nxt AS before_sequence, nxt - seq - 1 AS missing_count
FROM n WHERE nxt - seq > 1
