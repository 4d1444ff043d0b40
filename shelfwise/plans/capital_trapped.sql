-- uses: inventory_positions
WITH cost AS (
  SELECT f.Product_ID,
         CASE WHEN sum(CASE WHEN lower(CAST(f.Units_Sold AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Sold END) > 0
              THEN (coalesce(sum(f.Net_Sales), 0) - coalesce(sum(f.Gross_Profit), 0))::DOUBLE
                   / sum(CASE WHEN lower(CAST(f.Units_Sold AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Units_Sold END) END AS Unit_Cost
  FROM fact_sales f JOIN dim_date c ON f.Date_ID = c.Date_ID WHERE c.Year = 2025
  GROUP BY f.Product_ID
)
SELECT d.Category, count(*)::BIGINT AS Overstock_Positions, coalesce(sum(p.Stock), 0)::DOUBLE AS Overstock_Units,
       coalesce(sum(p.Stock * k.Unit_Cost), 0)::DOUBLE AS Capital_Trapped
FROM inventory_positions p
LEFT JOIN cost k ON p.Product_ID = k.Product_ID
LEFT JOIN dim_product d ON p.Product_ID = d.Product_ID
WHERE p.YearMonth = '202512' AND p.Overstock
GROUP BY d.Category
