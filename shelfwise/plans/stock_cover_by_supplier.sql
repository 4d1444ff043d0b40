-- Active positions and their stock per coverage band and main supplier of the product.
-- uses: inventory_positions
WITH o AS (
  SELECT Product_ID, Supplier_ID, count(DISTINCT PO_ID) AS Orders FROM fact_purchase_orders GROUP BY ALL
),
m AS (
  SELECT Product_ID, Supplier_ID FROM o
  QUALIFY row_number() OVER (PARTITION BY Product_ID ORDER BY Orders DESC, Supplier_ID) = 1
),
b AS (
  SELECT m.Supplier_ID, CASE WHEN coalesce(p.Stock, 0) <= 0 THEN 0 ELSE p.Stock END AS Units,
         CASE WHEN coalesce(p.Stock, 0) <= 0 THEN 'zero' WHEN p.Overstock THEN '>180'
              WHEN p.Low_Coverage THEN '<30' ELSE '30-180' END AS Coverage_Band
  FROM inventory_positions p LEFT JOIN m ON m.Product_ID = p.Product_ID WHERE p.Active
)
SELECT Supplier_ID, Coverage_Band, count(*)::BIGINT AS Positions, sum(Units)::DOUBLE AS Stock_Units,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY Supplier_ID) AS Share
FROM b GROUP BY Supplier_ID, Coverage_Band
