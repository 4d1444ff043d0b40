-- Replenishment, shrinkage and largest closing stock per product, store and month.
WITH cal AS (
  SELECT Date_ID, CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth FROM dim_date
)
SELECT f.Product_ID, f.Store_ID, c.YearMonth,
       coalesce(sum(CASE WHEN lower(CAST(f.Units_Replenished AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Replenished END), 0)::DOUBLE AS Units_Replenished_Month,
       coalesce(sum(CASE WHEN lower(CAST(f.Units_Shrinkage AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Shrinkage END), 0)::DOUBLE AS Units_Shrinkage_Month,
       max(CASE WHEN lower(CAST(f.Stock_End AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Stock_End END)::DOUBLE AS Stock_End_Month
FROM fact_inventory_snapshot f LEFT JOIN cal c ON f.Date_ID = c.Date_ID
GROUP BY f.Product_ID, f.Store_ID, c.YearMonth
