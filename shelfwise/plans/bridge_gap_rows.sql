-- Bridge rows with the demand-supply gap and flags.
-- uses: bridge_mart
SELECT Product_ID, Store_ID, YearMonth,
       Units_Replenished_Month - Units_Sold_Month AS Demand_Supply_Gap,
       CASE WHEN Units_Sold_Month = 0 THEN NULL ELSE Units_Replenished_Month / Units_Sold_Month END AS Repl_Sales_Ratio,
       coalesce(Units_Replenished_Month - Units_Sold_Month > 0, false) AS Overbuy_Flag,
       coalesce(Units_Replenished_Month - Units_Sold_Month < 0, false) AS Underbuy_Flag
FROM bridge_mart
