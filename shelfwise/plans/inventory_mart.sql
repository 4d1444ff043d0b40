-- Each snapshot row with its month and days of coverage.
WITH cal AS (
  SELECT Date_ID, CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth,
         day(last_day(make_date(Year, MonthNumber, 1))) AS Days
  FROM dim_date
),
rows AS (
  SELECT f.Date_ID, f.Product_ID, f.Store_ID, c.YearMonth, c.Days,
         CASE WHEN lower(CAST(f.Stock_Begin AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Stock_Begin END AS Stock_Begin,
         CASE WHEN lower(CAST(f.Units_Sold AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Sold END AS Units_Sold,
         CASE WHEN lower(CAST(f.Units_Replenished AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Replenished END AS Units_Replenished,
         CASE WHEN lower(CAST(f.Units_Shrinkage AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Shrinkage END AS Units_Shrinkage,
         CASE WHEN lower(CAST(f.Units_Returned_Resellable AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Returned_Resellable END AS Units_Returned_Resellable,
         CASE WHEN lower(CAST(f.Stock_End AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Stock_End END AS Stock_End
  FROM fact_inventory_snapshot f LEFT JOIN cal c ON f.Date_ID = c.Date_ID
)
SELECT Date_ID, Product_ID, Store_ID, YearMonth, Stock_Begin, Units_Sold, Units_Replenished, Units_Shrinkage,
       Units_Returned_Resellable, Stock_End,
       CASE WHEN YearMonth IS NULL OR Units_Sold = 0 THEN NULL ELSE Stock_End * Days / Units_Sold END AS Coverage_Days
FROM rows
