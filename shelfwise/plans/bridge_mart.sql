-- Bridge mart: one row per (product, store, month) with sales; the other
-- facts align with null keys matching null keys.
WITH cal AS (
  SELECT Date_ID, CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth
  FROM dim_date
),
sales AS (
  SELECT f.Product_ID, f.Store_ID, c.YearMonth,
         coalesce(sum(CASE WHEN lower(CAST(f.Units_Sold AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Sold END), 0)::DOUBLE AS Units_Sold_Month,
         coalesce(sum(f.Net_Sales), 0)::DECIMAL(28,2) AS Net_Sales_Month,
         coalesce(sum(f.Gross_Profit), 0)::DECIMAL(28,2) AS Gross_Profit_Month
  FROM fact_sales f LEFT JOIN cal c ON f.Date_ID = c.Date_ID
  GROUP BY ALL
),
rets AS (
  SELECT f.Product_ID, f.Store_ID, c.YearMonth,
         coalesce(sum(CASE WHEN lower(CAST(f.Return_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Return_Qty END), 0)::DOUBLE AS Return_Qty_Month
  FROM fact_returns f LEFT JOIN cal c ON f.Date_ID_Return = c.Date_ID
  GROUP BY ALL
),
inv AS (
  SELECT f.Product_ID, f.Store_ID, c.YearMonth,
         coalesce(sum(CASE WHEN lower(CAST(f.Units_Replenished AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Replenished END), 0)::DOUBLE AS Units_Replenished_Month,
         coalesce(sum(CASE WHEN lower(CAST(f.Units_Shrinkage AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Shrinkage END), 0)::DOUBLE AS Units_Shrinkage_Month,
         max(CASE WHEN lower(CAST(f.Stock_End AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Stock_End END)::DOUBLE AS Stock_End_Month
  FROM fact_inventory_snapshot f LEFT JOIN cal c ON f.Date_ID = c.Date_ID
  GROUP BY ALL
),
pos AS (
  SELECT f.Product_ID, f.Store_ID, c.YearMonth,
         coalesce(sum(CASE WHEN lower(CAST(f.Order_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Order_Qty END), 0)::DOUBLE AS PO_Qty_Ordered_Month,
         coalesce(sum(CASE WHEN lower(CAST(f.Received_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Received_Qty END), 0)::DOUBLE AS PO_Qty_Received_Month,
         avg(CASE WHEN lower(CAST(f.Lead_Time_Days_Actual AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Lead_Time_Days_Actual END)::DOUBLE AS PO_LT_Actual_Avg
  FROM fact_purchase_orders f LEFT JOIN cal c ON f.Date_ID_ActualArrival = c.Date_ID
  GROUP BY ALL
)
SELECT s.Product_ID, s.Store_ID, s.YearMonth,
       s.Units_Sold_Month, s.Net_Sales_Month, s.Gross_Profit_Month,
       r.Return_Qty_Month,
       i.Units_Replenished_Month, i.Units_Shrinkage_Month, i.Stock_End_Month,
       p.PO_Qty_Ordered_Month, p.PO_Qty_Received_Month, p.PO_LT_Actual_Avg,
       d.Brand, d.Category, d.Subcategory, d.Price_Band, d.Lifecycle_Flag,
       st.Store_Type, st.Country, st.Region
FROM sales s
LEFT JOIN rets r ON s.Product_ID IS NOT DISTINCT FROM r.Product_ID AND s.Store_ID IS NOT DISTINCT FROM r.Store_ID
                AND s.YearMonth IS NOT DISTINCT FROM r.YearMonth
LEFT JOIN inv i ON s.Product_ID IS NOT DISTINCT FROM i.Product_ID AND s.Store_ID IS NOT DISTINCT FROM i.Store_ID
               AND s.YearMonth IS NOT DISTINCT FROM i.YearMonth
LEFT JOIN pos p ON s.Product_ID IS NOT DISTINCT FROM p.Product_ID AND s.Store_ID IS NOT DISTINCT FROM p.Store_ID
               AND s.YearMonth IS NOT DISTINCT FROM p.YearMonth
LEFT JOIN dim_product d ON s.Product_ID = d.Product_ID
LEFT JOIN dim_store st ON s.Store_ID = st.Store_ID
