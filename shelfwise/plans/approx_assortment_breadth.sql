-- Distinct products sold (units > 0) per store and month, exactly.
WITH cal AS (
  SELECT Date_ID, CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth FROM dim_date
)
SELECT f.Store_ID, c.YearMonth,
       count(DISTINCT CASE WHEN f.Units_Sold > 0 AND lower(CAST(f.Units_Sold AS VARCHAR)) NOT LIKE '%nan' THEN f.Product_ID END)::BIGINT AS Products_Sold
FROM fact_sales f LEFT JOIN cal c ON f.Date_ID = c.Date_ID
GROUP BY f.Store_ID, c.YearMonth
