-- uses: inventory_positions
SELECT YearMonth, count(*) FILTER (WHERE Active)::BIGINT AS Active_Positions,
       count(*) FILTER (WHERE Zero_Stock)::BIGINT AS Zero_Stock_Positions,
       (count(*) FILTER (WHERE Zero_Stock))::DOUBLE / count(*) FILTER (WHERE Active) AS Zero_Stock_Share
FROM inventory_positions GROUP BY YearMonth HAVING count(*) FILTER (WHERE Active) > 0
