-- uses: supplier_scorecard
SELECT CASE WHEN Reliability_Score IS NULL THEN 'Unknown' WHEN Reliability_Score < 0.80 THEN '<0.80'
            WHEN Reliability_Score < 0.90 THEN '0.80–0.90' ELSE '>0.90' END AS Reliability_Band,
       CASE WHEN PO_LT_Actual_Avg IS NULL OR PO_LT_Planned_Avg IS NULL THEN 'unknown'
            WHEN PO_LT_Actual_Avg > PO_LT_Planned_Avg THEN 'late' ELSE 'on_time' END AS Delay_Class,
       count(DISTINCT Supplier_ID)::BIGINT AS Suppliers
FROM supplier_scorecard WHERE Year = 2025 GROUP BY ALL
