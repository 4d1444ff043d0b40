-- Sales per product, store and sale month.
WITH cal AS (
  SELECT Date_ID, CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth FROM dim_date
)
SELECT f.Product_ID, f.Store_ID, c.YearMonth,
       coalesce(sum(CASE WHEN lower(CAST(f.Units_Sold AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Sold END), 0)::DOUBLE AS Units_Sold_Month,
       coalesce(sum(f.Net_Sales), 0)::DECIMAL(28,2) AS Net_Sales_Month,
       coalesce(sum(f.Gross_Profit), 0)::DECIMAL(28,2) AS Gross_Profit_Month
FROM fact_sales f LEFT JOIN cal c ON f.Date_ID = c.Date_ID
GROUP BY f.Product_ID, f.Store_ID, c.YearMonth
