-- uses: supplier_risk_score
SELECT Year, Rank::INTEGER AS Rank, Supplier_ID, Supplier_Name, Risk_Score FROM (
  SELECT *, row_number() OVER (PARTITION BY Year ORDER BY Risk_Score DESC, Supplier_ID ASC, Supplier_Name ASC NULLS LAST) AS Rank
  FROM supplier_risk_score WHERE Risk_Score IS NOT NULL AND Year IS NOT NULL
) WHERE Rank <= 10
