-- uses: inventory_positions
SELECT d.Category, count(*) FILTER (WHERE Active)::BIGINT AS Active_Positions,
       count(*) FILTER (WHERE Zero_Stock)::BIGINT AS Zero_Stock_Positions,
       (count(*) FILTER (WHERE Zero_Stock))::DOUBLE / count(*) FILTER (WHERE Active) AS Zero_Stock_Share
FROM inventory_positions p LEFT JOIN dim_product d ON p.Product_ID = d.Product_ID
WHERE p.YearMonth BETWEEN '202501' AND '202512'
GROUP BY d.Category HAVING count(*) FILTER (WHERE Active) > 0
