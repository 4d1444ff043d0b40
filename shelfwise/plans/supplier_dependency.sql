-- Revenue on products that one supplier alone delivered, per supplier and year.
WITH d AS (
  SELECT DISTINCT p.Supplier_ID, p.Product_ID, c.Year FROM fact_purchase_orders p LEFT JOIN dim_date c ON c.Date_ID = p.Date_ID_PO
  WHERE p.Received_Qty > 0 AND NOT isnan(p.Received_Qty)
),
s AS (
  SELECT f.Product_ID, c.Year, sum(f.Net_Sales) AS Net FROM fact_sales f LEFT JOIN dim_date c ON c.Date_ID = f.Date_ID GROUP BY ALL
),
t AS (SELECT Year, sum(Net) AS Total FROM s GROUP BY Year),
r AS (
  SELECT d.*, d.Product_ID IS NOT NULL AND count(*) OVER (PARTITION BY Product_ID, Year) = 1 AS Sole FROM d
)
SELECT r.Supplier_ID, r.Year::INTEGER AS Year, count(r.Product_ID)::BIGINT AS Products, count_if(r.Sole)::BIGINT AS Sole_Products,
       coalesce(sum(s.Net) FILTER (r.Sole), 0)::DECIMAL(28,2) AS Sole_Net_Sales,
       coalesce(sum(s.Net) FILTER (r.Sole), 0)::DOUBLE / nullif(any_value(t.Total)::DOUBLE, 0) AS Sales_Share
FROM r LEFT JOIN s ON s.Product_ID = r.Product_ID AND s.Year IS NOT DISTINCT FROM r.Year
LEFT JOIN t ON t.Year IS NOT DISTINCT FROM r.Year
GROUP BY r.Supplier_ID, r.Year
