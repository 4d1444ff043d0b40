-- Every supplier registration with its reliability band.
WITH s AS (SELECT Supplier_ID, Supplier_Name, CASE WHEN lower(CAST(Reliability_Score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE Reliability_Score END AS Score FROM dim_supplier)
SELECT Supplier_ID, Supplier_Name, Score AS Reliability_Score,
       CASE WHEN Score IS NULL THEN 'Unknown' WHEN Score < 0.80 THEN '<0.80' WHEN Score < 0.90 THEN '0.80–0.90' ELSE '>0.90' END AS Reliability_Band
FROM s
