-- Shares of supplier-years beyond fixed thresholds.
-- uses: supplier_scorecard
SELECT 'FillRate_lt_0.95_Pct' AS Metric, avg(coalesce(PO_FillRate_Year < 0.95, false)::INTEGER) AS Value FROM supplier_scorecard
UNION ALL SELECT 'FillRate_gt_1.02_Pct', avg(coalesce(PO_FillRate_Year > 1.02, false)::INTEGER) FROM supplier_scorecard
UNION ALL SELECT 'PO_Pct_Late_gt_0.10_Share', avg(coalesce(PO_Pct_Late > 0.10, false)::INTEGER) FROM supplier_scorecard
UNION ALL SELECT 'Invoices_Pct_Late_gt_0.10_Share', avg(coalesce(Invoices_Pct_Late > 0.10, false)::INTEGER) FROM supplier_scorecard
