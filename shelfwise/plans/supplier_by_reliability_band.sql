-- Supplier measures of the scorecard by reliability band.
-- uses: supplier_scorecard
WITH b AS (
  SELECT *, CASE WHEN Reliability_Score IS NULL THEN 'Unknown' WHEN Reliability_Score < 0.80 THEN '<0.80'
                 WHEN Reliability_Score < 0.90 THEN '0.80–0.90' ELSE '>0.90' END AS Reliability_Band
  FROM supplier_scorecard
)
SELECT Reliability_Band, count(DISTINCT Supplier_ID)::BIGINT AS Suppliers, count(DISTINCT Year)::BIGINT AS Years,
       coalesce(sum(PO_Lines_Count), 0)::BIGINT AS PO_Lines,
       avg(PO_FillRate_Year) AS Avg_FillRate, avg(PO_LT_Planned_Avg) AS Avg_LT_Planned,
       avg(PO_LT_Actual_Avg) AS Avg_LT_Actual, avg(PO_Pct_Late) AS Avg_PO_Pct_Late,
       avg(Invoices_Pct_Late) AS Avg_Invoices_Pct_Late, avg(Payment_Delay_Days_Avg) AS Avg_Payment_Delay_Days
FROM b GROUP BY Reliability_Band
