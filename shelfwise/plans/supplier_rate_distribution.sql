-- uses: supplier_scorecard
WITH l AS (
  SELECT 'PO_FillRate_Year' AS Metric, PO_FillRate_Year AS v FROM supplier_scorecard WHERE PO_FillRate_Year IS NOT NULL
  UNION ALL SELECT 'PO_Pct_Late', PO_Pct_Late FROM supplier_scorecard WHERE PO_Pct_Late IS NOT NULL
),
k AS (SELECT Metric, v, CASE WHEN v < 0 THEN -1 ELSE floor(v * 20)::BIGINT END AS k FROM l)
SELECT Metric,
       CASE WHEN v >= 1.2 OR k >= 24 THEN 1.2 ELSE k / 20.0 END AS Bucket_Low,
       CASE WHEN v >= 1.2 OR k >= 24 THEN NULL ELSE (k + 1) / 20.0 END AS Bucket_High,
       count(*)::BIGINT AS Supplier_Years
FROM k GROUP BY ALL
