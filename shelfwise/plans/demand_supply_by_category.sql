-- Gap measures of the bridge mart by product category.
-- uses: bridge_gap_rows, bridge_mart
SELECT b.Category, count(*)::BIGINT AS Rows, avg(g.Demand_Supply_Gap) AS Avg_Gap,
       avg(g.Overbuy_Flag::INTEGER) AS Overbuy_Pct, avg(g.Underbuy_Flag::INTEGER) AS Underbuy_Pct,
       avg(g.Repl_Sales_Ratio) AS Ratio_Avg
FROM bridge_mart b JOIN bridge_gap_rows g
  ON b.Product_ID IS NOT DISTINCT FROM g.Product_ID AND b.Store_ID IS NOT DISTINCT FROM g.Store_ID
 AND b.YearMonth IS NOT DISTINCT FROM g.YearMonth
GROUP BY b.Category
