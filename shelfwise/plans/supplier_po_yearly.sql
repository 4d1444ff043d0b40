-- PO execution per supplier and order year; the line count is distinct orders.
WITH cal AS (SELECT Date_ID, Year FROM dim_date),
agg AS (
  SELECT f.Supplier_ID, c.Year::INTEGER AS Year,
         count(DISTINCT f.PO_ID)::BIGINT AS PO_Lines_Count,
         coalesce(sum(CASE WHEN lower(CAST(f.Order_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Order_Qty END), 0)::DOUBLE AS PO_Units_Ordered_Year,
         coalesce(sum(CASE WHEN lower(CAST(f.Received_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Received_Qty END), 0)::DOUBLE AS PO_Units_Received_Year,
         avg(CASE WHEN lower(CAST(f.Lead_Time_Days_Planned AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Lead_Time_Days_Planned END)::DOUBLE AS PO_LT_Planned_Avg,
         avg(CASE WHEN lower(CAST(f.Lead_Time_Days_Actual AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Lead_Time_Days_Actual END)::DOUBLE AS PO_LT_Actual_Avg,
         count(*) FILTER (WHERE lower(regexp_replace(f.Is_Late, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 'y', 'yes'))::BIGINT AS PO_Late_Count
  FROM fact_purchase_orders f LEFT JOIN cal c ON f.Date_ID_PO = c.Date_ID
  GROUP BY f.Supplier_ID, c.Year
)
SELECT *,
       CASE WHEN PO_Units_Ordered_Year = 0 THEN NULL ELSE PO_Units_Received_Year / PO_Units_Ordered_Year END AS PO_FillRate_Year,
       CASE WHEN PO_Lines_Count = 0 THEN NULL ELSE PO_Late_Count / PO_Lines_Count END AS PO_Pct_Late
FROM agg
