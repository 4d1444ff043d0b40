-- Lead-time distribution statistics per order year over all PO lines.
WITH p AS (
  SELECT c.Year::INTEGER AS Year,
         CASE WHEN lower(CAST(f.Lead_Time_Days_Planned AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Lead_Time_Days_Planned END AS planned,
         CASE WHEN lower(CAST(f.Lead_Time_Days_Actual AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Lead_Time_Days_Actual END AS actual
  FROM fact_purchase_orders f LEFT JOIN dim_date c ON f.Date_ID_PO = c.Date_ID
),
l AS (
  SELECT Year, 'Lead_Time_Days_Planned' AS Metric, planned AS v FROM p
  UNION ALL SELECT Year, 'Lead_Time_Days_Actual', actual FROM p
  UNION ALL SELECT Year, 'Delay_Days', actual - planned FROM p
)
SELECT Year, Metric, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY Year, Metric
