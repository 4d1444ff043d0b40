-- Product x store x month positions of the inventory mart with the KPI flags.
-- uses: inventory_mart
WITH p AS (
  SELECT Product_ID, Store_ID, YearMonth, max(Stock_End) AS Stock, max(Units_Sold) AS Sold,
         day(last_day(strptime(YearMonth || '01', '%Y%m%d')::DATE)) AS Days
  FROM inventory_mart WHERE YearMonth IS NOT NULL
  GROUP BY Product_ID, Store_ID, YearMonth
),
c AS (
  SELECT *, CASE WHEN Sold = 0 THEN NULL ELSE Stock * Days / Sold END AS Coverage,
         coalesce(Stock > 0, false) OR coalesce(Sold > 0, false) AS Active
  FROM p
)
SELECT Product_ID, Store_ID, YearMonth, Stock, Sold, Coverage, Active,
       Active AND NOT coalesce(Stock > 0, false) AS Zero_Stock,
       Active AND coalesce(Stock > 0, false) AND coalesce(Coverage < 30, false) AS Low_Coverage,
       Active AND (coalesce(Coverage > 180, false) OR (coalesce(Stock > 0, false) AND (Sold IS NULL OR Sold = 0))) AS Overstock
FROM c
