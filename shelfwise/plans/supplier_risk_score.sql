-- Composite risk per supplier-year registration; late lines over all PO line rows.
-- uses: supplier_scorecard
WITH rows AS (
  SELECT f.Supplier_ID, c.Year::INTEGER AS Year, count(*) AS N
  FROM fact_purchase_orders f LEFT JOIN dim_date c ON f.Date_ID_PO = c.Date_ID GROUP BY f.Supplier_ID, c.Year
),
parts AS (
  SELECT s.Supplier_ID, s.Year, s.Supplier_Name,
         CASE WHEN s.PO_FillRate_Year IS NULL THEN NULL ELSE least(greatest(1 - s.PO_FillRate_Year, 0.0), 1.0) END AS U,
         CASE WHEN r.N IS NULL OR s.PO_Late_Count IS NULL THEN NULL ELSE least(greatest(s.PO_Late_Count / r.N, 0.0), 1.0) END AS L,
         CASE WHEN s.Reliability_Score IS NULL THEN NULL ELSE least(greatest(1 - s.Reliability_Score, 0.0), 1.0) END AS R
  FROM supplier_scorecard s LEFT JOIN rows r ON s.Supplier_ID = r.Supplier_ID AND s.Year IS NOT DISTINCT FROM r.Year
)
SELECT Supplier_ID, Year, Supplier_Name, U AS Underfill_Risk, L AS Late_Risk, R AS Reliability_Risk,
       CASE WHEN U IS NULL AND L IS NULL AND R IS NULL THEN NULL
            ELSE 100.0 * (coalesce(U, 0) + coalesce(L, 0) + coalesce(R, 0))
                 / ((U IS NOT NULL)::INTEGER + (L IS NOT NULL)::INTEGER + (R IS NOT NULL)::INTEGER) END AS Risk_Score
FROM parts
