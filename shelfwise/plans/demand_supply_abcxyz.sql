-- Gap measures of the bridge mart by the products' ABC and XYZ classes.
-- uses: bridge_gap_rows
SELECT p.ABC_Class, p.XYZ_Class, count(*)::BIGINT AS Rows, avg(g.Demand_Supply_Gap) AS Avg_Gap,
       avg(g.Overbuy_Flag::INTEGER) AS Overbuy_Pct, avg(g.Underbuy_Flag::INTEGER) AS Underbuy_Pct,
       avg(g.Repl_Sales_Ratio) AS Ratio_Avg
FROM bridge_gap_rows g LEFT JOIN dim_product p ON g.Product_ID = p.Product_ID
GROUP BY p.ABC_Class, p.XYZ_Class
