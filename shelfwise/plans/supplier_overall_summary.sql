-- Distribution statistics over supplier-years for six execution metrics.
-- uses: supplier_scorecard
WITH l AS (
  SELECT 'PO_FillRate_Year' AS Metric, PO_FillRate_Year AS v FROM supplier_scorecard
  UNION ALL SELECT 'PO_LT_Actual_Avg', PO_LT_Actual_Avg FROM supplier_scorecard
  UNION ALL SELECT 'PO_LT_Planned_Avg', PO_LT_Planned_Avg FROM supplier_scorecard
  UNION ALL SELECT 'PO_Pct_Late', PO_Pct_Late FROM supplier_scorecard
  UNION ALL SELECT 'Invoices_Pct_Late', Invoices_Pct_Late FROM supplier_scorecard
  UNION ALL SELECT 'Payment_Delay_Days_Avg', Payment_Delay_Days_Avg FROM supplier_scorecard
)
SELECT Metric, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY Metric
