-- Returned quantity per product, store and month of the return.
WITH cal AS (
  SELECT Date_ID, CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth FROM dim_date
)
SELECT f.Product_ID, f.Store_ID, c.YearMonth,
       coalesce(sum(CASE WHEN lower(CAST(f.Return_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Return_Qty END), 0)::DOUBLE AS Return_Qty_Month
FROM fact_returns f LEFT JOIN cal c ON f.Date_ID_Return = c.Date_ID
GROUP BY f.Product_ID, f.Store_ID, c.YearMonth
