-- PO units and mean actual lead time per product, destination and arrival month.
WITH cal AS (
  SELECT Date_ID, CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth FROM dim_date
)
SELECT f.Product_ID, f.Store_ID, c.YearMonth,
       coalesce(sum(CASE WHEN lower(CAST(f.Order_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Order_Qty END), 0)::DOUBLE AS PO_Qty_Ordered_Month,
       coalesce(sum(CASE WHEN lower(CAST(f.Received_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Received_Qty END), 0)::DOUBLE AS PO_Qty_Received_Month,
       avg(CASE WHEN lower(CAST(f.Lead_Time_Days_Actual AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Lead_Time_Days_Actual END)::DOUBLE AS PO_LT_Actual_Avg
FROM fact_purchase_orders f LEFT JOIN cal c ON f.Date_ID_ActualArrival = c.Date_ID
GROUP BY f.Product_ID, f.Store_ID, c.YearMonth
