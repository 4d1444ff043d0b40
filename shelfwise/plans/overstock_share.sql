-- uses: inventory_positions
SELECT YearMonth, count(*) FILTER (WHERE Active)::BIGINT AS Active_Positions,
       count(*) FILTER (WHERE Overstock)::BIGINT AS Overstock_Positions,
       coalesce(sum(Stock) FILTER (WHERE Overstock), 0)::DOUBLE AS Overstock_Units,
       (count(*) FILTER (WHERE Overstock))::DOUBLE / count(*) FILTER (WHERE Active) AS Overstock_Share
FROM inventory_positions GROUP BY YearMonth HAVING count(*) FILTER (WHERE Active) > 0
